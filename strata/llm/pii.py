"""Find personal data: loose generators propose overlapping spans, and boosted trees choose.

The trees are applied as a SQL expression to the candidates within each row, so there is no shuffle
and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from strata.llm.arrays import let, make_struct
from strata.llm.frames import (
    text_or_empty,
    with_computed_column,
    with_struct_fields,
    make_temp_column_name,
)
from strata.llm.pii_candidates import find_candidates, strict_spans
from strata.llm.pii_model import PiiModel, fit_pii_model
from strata.llm.pii_starter import generate_synthetic_sentences
from strata.llm.spans import add_uncovered_spans


def find_pii(
    docs: DataFrame, model: PiiModel | None = None, text: str = "text"
) -> DataFrame:
    """Add the personal data of each text as arrays of spans.

    ``strict_spans`` are the well-formed e-mail addresses, IP addresses, card and phone numbers, by
    kind and then by start. ``spans`` are these and the candidates that the model selects, by start,
    less any candidate that another span covers. ``spans.redacted`` blanks them out. Without a
    ``model`` from ``fit_pii_model``, one is first fitted on the starter sentences.

    A null or empty text has no spans, and one of any length is read whole. Of candidates for the
    same stretch the surest stays, and of equally sure ones the last kind in the alphabet.
    """
    model = model or fit_pii_model(generate_synthetic_sentences(docs.sparkSession))
    non_null_text = text_or_empty(text)
    candidates_col = make_temp_column_name()

    def combine_spans(strict: Column) -> Column:
        return make_struct(
            strict_spans=strict,
            spans=add_uncovered_spans(strict, model.selected(candidates_col)),
        )

    candidates_df = with_computed_column(
        docs, candidates_col, find_candidates(non_null_text)
    )
    return with_struct_fields(
        candidates_df, let(strict_spans(non_null_text), combine_spans)
    ).drop(candidates_col)
