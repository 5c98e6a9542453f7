SELECT DISTINCT ON (sku, export_day)
    sku, make_timestamp(epoch_us(_ingested_at))::date AS export_day, unit_cost, unit_price
FROM raw_products
WHERE sku IS NOT NULL
ORDER BY
    _ingested_at DESC, product_name DESC, category DESC, subcategory DESC, supplier_id DESC,
    unit_cost DESC, unit_price DESC
