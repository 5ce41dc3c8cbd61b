"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def doc_key() -> Column:
    """Hash the id and text to distinguish documents with duplicate or null ids."""
    return F.xxhash64(F.col("doc_id").cast("long"), sanitized_text())


def select_keyed_docs(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``doc_key`` and a non-null ``text``."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        doc_key().alias("doc_key"),
        sanitized_text().alias("text"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda reads it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def pack_row(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct and add ``temp_cols`` without name conflicts."""
    return df.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in temp_cols.items())
    )


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Undo ``pack_row`` and append ``extra_cols``, which replace columns of the same name."""
    original_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in original_cols), *extra_cols
    )
