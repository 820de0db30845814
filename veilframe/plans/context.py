"""Shared loading of rules and vocabulary for the jobs of one data set."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from veilframe.operators.rules import Rule, RuleError, dataset_seed, load_rules
from veilframe.operators.vocab import FakeVocabulary
from veilframe.sources.tables import read_table


@dataclass
class MaskingContext:
    rules: list[Rule]
    vocab: FakeVocabulary
    seed: str

    def rule(self, method: str, source: str | None = None) -> Rule:
        for r in self.rules:
            if r.method == method and (source is None or r.source == source):
                return r
        raise RuleError(f"no enabled {method} rule for {source or 'any column'}")


def masking_context(spark: SparkSession, folder: str, dataset: str = "users_raw") -> MaskingContext:
    """Validated enabled rules of ``dataset`` and the fake vocabulary.

    Rules are checked before any data table is read; invalid rules raise.
    """
    rules = load_rules(read_table(spark, folder, "mask_rules"), dataset)
    vocab = FakeVocabulary(read_table(spark, folder, "fake_vocab"))
    return MaskingContext(rules, vocab, dataset_seed(rules))
