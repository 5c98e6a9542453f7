"""Tests for the operators' physical plan guarantees and CLI."""

from __future__ import annotations

import re

import pytest

from strata.llm.__main__ import main
from strata.llm.line_dedup import remove_boilerplate_lines
from strata.llm.mixing import MarginalTarget, mix_to_targets
from strata.llm.pii import find_pii
from strata.llm.pii_model import PiiModel
from strata.llm.quality_rules import apply_quality_rules
from strata.llm.secret_scan import scan_secrets
from tests.llm.corpora import read_corpus_rows

JVM_ONLY_TRANSFORMS = {
    "quality rules": apply_quality_rules,
    "secrets": scan_secrets,
    "personal data": lambda docs: find_pii(docs, PiiModel("1D", {"email": 0.5})),
    "boilerplate": lambda docs: remove_boilerplate_lines(docs, "source"),
    "mixing": lambda docs: mix_to_targets(
        docs, {"lang": MarginalTarget({"en": 1})}, 0.5, "n_chars"
    ),
}


@pytest.fixture
def docs(spark, odd_corpus):
    return spark.read.parquet(f"{odd_corpus}/documents.parquet")


@pytest.mark.parametrize("operator", JVM_ONLY_TRANSFORMS)
def test_plan_has_no_shuffles_or_python_udfs(docs, settings, capsys, operator):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    JVM_ONLY_TRANSFORMS[operator](docs).explain()
    assert not re.search(r"\bExchange|Python|Arrow|Pandas", capsys.readouterr().out)


def test_filter_on_kept_does_not_recompute_quality_rules(docs, capsys):
    apply_quality_rules(docs).where("kept").explain()
    plan_lines = capsys.readouterr().out.splitlines()
    (filter_node,) = (line for line in plan_lines if re.search(r"\bFilter ", line))
    assert "lambda" not in filter_node


def test_cli_writes_all_rows(spark, odd_corpus, tmp_path):
    main(["document_quality", odd_corpus, str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(
        read_corpus_rows(odd_corpus)
    )
