"""Fixed schemas and readers for the input tables.

Every table is read with a declared schema (no inference), so a malformed
file fails fast instead of silently changing types, and Parquet column
pruning / predicate pushdown apply to every read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TWEETS = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("author_id", T.StringType()),
        T.StructField("inbound", T.BooleanType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("response_tweet_id", T.StringType()),
        T.StructField("in_response_to_tweet_id", T.LongType()),
        T.StructField("row_pos", T.LongType()),
    ]
)

TAXONOMY = T.StructType(
    [
        T.StructField("intent", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("default_routing", T.StringType()),
        T.StructField("sensitive", T.BooleanType()),
        T.StructField("examples", T.ArrayType(T.StringType())),
        T.StructField("canned_reply", T.StringType()),
    ]
)

INTENT_RULES = T.StructType(
    [
        T.StructField("ruleset", T.StringType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("pattern", T.StringType()),
    ]
)

EVAL_CASES = T.StructType(
    [
        T.StructField("case_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("customer_text", T.StringType()),
        T.StructField("gold_intent", T.StringType()),
        T.StructField("gold_decision", T.StringType()),
        T.StructField("gold_reason", T.StringType()),
        T.StructField("rubric_checklist", T.ArrayType(T.StringType())),
        T.StructField("edge_case_tags", T.ArrayType(T.StringType())),
        T.StructField("historical_agent_reply", T.StringType()),
    ]
)

HUMAN_SCORE_STRUCT = T.StructType(
    [
        T.StructField("correctness_groundedness", T.IntegerType()),
        T.StructField("tone_brand_fit", T.IntegerType()),
        T.StructField("completeness", T.IntegerType()),
        T.StructField("actionability", T.IntegerType()),
        T.StructField("overall_score", T.DoubleType()),
        T.StructField("human_notes", T.StringType()),
    ]
)

HUMAN_SCORES = T.StructType(
    [
        T.StructField("case_id", T.LongType()),
        T.StructField("rater_id", T.StringType()),
        T.StructField("reference_reply", T.StringType()),
        T.StructField("rubric_checklist", T.ArrayType(T.StringType())),
        T.StructField("human_judge_scores", HUMAN_SCORE_STRUCT),
    ]
)

JUDGE_SCORE_STRUCT = T.StructType(
    [
        T.StructField("correctness_groundedness", T.IntegerType()),
        T.StructField("tone_brand_fit", T.IntegerType()),
        T.StructField("completeness", T.IntegerType()),
        T.StructField("actionability", T.IntegerType()),
        T.StructField("overall_score", T.DoubleType()),
        T.StructField("judge_mode", T.StringType()),
    ]
)

SYSTEM_PREDICTIONS = T.StructType(
    [
        T.StructField("system", T.StringType()),
        T.StructField("case_id", T.LongType()),
        T.StructField("intent", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("method", T.StringType()),
        T.StructField("decision", T.StringType()),
        T.StructField("rule_triggered", T.StringType()),
        T.StructField("draft_reply", T.StringType()),
        T.StructField("groundedness_score", T.DoubleType()),
        T.StructField("max_similarity", T.DoubleType()),
        T.StructField("judge_scores", JUDGE_SCORE_STRUCT),
        T.StructField("chunk_no", T.IntegerType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

MODEL_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("case_ids", T.ArrayType(T.LongType())),
        T.StructField("raw_text", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("attempt", T.IntegerType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "tweets": TWEETS,
    "taxonomy": TAXONOMY,
    "intent_rules": INTENT_RULES,
    "eval_cases": EVAL_CASES,
    "human_scores": HUMAN_SCORES,
    "system_predictions": SYSTEM_PREDICTIONS,
    "model_responses": MODEL_RESPONSES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet dataset per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
