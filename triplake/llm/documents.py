"""Document keys, and helpers for joining operator results back to documents.

Annotations do not carry the text. Their join key is ``doc``, a struct of ``doc_id`` and a text
hash. Unlike the id alone, it is never null and distinguishes different texts that share an id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.operators.joins import broadcast_if_small, salted_join, skew_safe_join
from triplake.operators.sizes import SkewedGroups

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def doc_text_column(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"], F.lit(""))


def doc_id_column(docs: DataFrame) -> Column:
    return docs["doc_id"].cast("bigint").alias("doc_id")


def doc_key_column(docs: DataFrame) -> Column:
    return F.struct(docs["doc_id"], F.xxhash64(doc_text_column(docs))).cast(KEY_TYPE)


def select_key_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select non-null ``doc`` and ``text`` columns, plus any ``extra_columns``."""
    return docs.select(
        doc_key_column(docs).alias("doc"),
        doc_text_column(docs).alias("text"),
        *extra_columns,
    )


def with_annotations(
    docs: DataFrame, doc_annotations: DataFrame
) -> tuple[DataFrame, str]:
    """Left join annotations (at most one row per key) as a uniquely named struct column.

    Returns the joined DataFrame and the name of the new column.
    """
    joined = _join_on_doc_key(docs, doc_annotations, "left")
    return joined, joined.columns[-1]


def get_annotations_per_row(docs: DataFrame, doc_annotations: DataFrame) -> DataFrame:
    """Left join each row's ``doc`` key to its single annotation row, without shuffling text."""
    keys = select_key_and_text(docs).select("doc")
    if _has_skewed_id(docs):
        return salted_join(keys, doc_annotations, ["doc"], "left")
    return keys.join(doc_annotations, "doc", "left")


def without(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Return the documents whose key is not in the ``doc`` column of ``listed`` (anti join)."""
    return _join_on_doc_key(docs, listed.select("doc"), "left_anti")


def only(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Return the documents whose key is in the ``doc`` column of ``listed`` (semi join)."""
    return _join_on_doc_key(docs, listed.select("doc"), "left_semi")


def _has_skewed_id(docs: DataFrame) -> bool:
    """Check ``doc_id`` for skew. A skewed key implies a skewed id, so no text needs to be read."""
    return bool(SkewedGroups.find(docs, [doc_id_column(docs)]))


def _join_on_doc_key(
    docs: DataFrame, doc_annotations: DataFrame, how: str
) -> DataFrame:
    """Join annotations to the documents as a single struct column, salting skewed keys."""
    struct_name = f"_{uuid.uuid4().hex}"
    annotation_struct = F.struct("*").alias(struct_name)
    if _has_skewed_id(docs):
        keyed_docs = docs.select(
            doc_key_column(docs).alias("doc"), F.struct("*").alias("row")
        )
        joined = skew_safe_join(
            keyed_docs, doc_annotations.select("doc", annotation_struct), ["doc"], how
        )
        return joined.select("row.*", *joined.drop(*keyed_docs.columns).columns)
    nested_annotations = broadcast_if_small(doc_annotations).select(annotation_struct)
    return docs.join(
        nested_annotations, doc_key_column(docs) == F.col(struct_name)["doc"], how
    )
