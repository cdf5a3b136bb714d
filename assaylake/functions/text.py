"""Text expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.binding import bind_columns

TERM_PATTERN = r"[\p{L}\p{Nd}]+"


def extract_terms(text: Column | str) -> Column:
    """Tokenize the lowercased text into runs of letters and decimal digits, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def with_term_counts(df: DataFrame, text: Column) -> DataFrame:
    """Add `n_terms` and `term_counts` (each distinct term with its frequency `n`). Both are null for null text.

    Run-length encoding each row's sorted terms avoids a shuffle.
    """
    sorted_terms_df = bind_columns(
        df.withColumn("_terms", extract_terms(text)), _terms="sort_array(_terms)"
    )
    run_starts_df = bind_columns(
        sorted_terms_df,
        _starts="filter(sequence(0, array_size(_terms)), i -> NOT get(_terms, i) <=> get(_terms, i - 1))",
    )
    counts_df = bind_columns(
        run_starts_df,
        n_terms="array_size(_terms)",
        term_counts="""
            transform(array_remove(_starts, size(_terms)),
                      (start, i) -> struct(_terms[start] AS term, _starts[i + 1] - start AS n))""",
    )
    return counts_df.drop("_terms", "_starts")


def has_text(text: Column | str) -> Column:
    """Check that the text is neither null nor empty."""
    return F.coalesce(F.octet_length(text) > 0, F.lit(False))


def null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)


def normalize_name(name: Column | str) -> Column:
    """Trim and lowercase a manually entered name."""
    return F.lower(F.trim(name))
