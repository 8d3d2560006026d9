"""Shared first steps of every plan: read, clean and label the comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audiscope.config import DEFAULT_RULE_SET
from audiscope.functions.rules import RuleSet, load_rule_set, load_rule_sets
from audiscope.operators.cleaning import clean_comments
from audiscope.operators.labelling import label_comments
from audiscope.sources.tables import read_comments, read_rules


def rule_set(spark: SparkSession, tables_dir: str, name: str = DEFAULT_RULE_SET) -> RuleSet:
    return load_rule_set(read_rules(spark, tables_dir), name)


def rule_sets(spark: SparkSession, tables_dir: str) -> dict[str, RuleSet]:
    return load_rule_sets(read_rules(spark, tables_dir))


def cleaned(spark: SparkSession, tables_dir: str, with_row_key: bool = False) -> DataFrame:
    return clean_comments(read_comments(spark, tables_dir), with_row_key=with_row_key)


def labelled(spark: SparkSession, tables_dir: str, rules: str = DEFAULT_RULE_SET,
             with_tokens: bool = False, with_row_key: bool = False) -> DataFrame:
    """Cleaned comments with is_positive, is_negative and cohort (and tokens)."""
    return label_comments(cleaned(spark, tables_dir, with_row_key=with_row_key),
                          rule_set(spark, tables_dir, rules), with_tokens=with_tokens)
