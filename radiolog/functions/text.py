"""Text formatting for contact lists and comparisons."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_CHARACTER = r"\p{L}\p{Nd}"


def title_case(text: Column | str) -> Column:
    """Capitalize each alphanumeric token: "o'BRIEN-smith" becomes "O'Brien-Smith".

    Spark's built-in `initcap` treats only spaces as word boundaries.
    """

    def capitalize_token(token: Column) -> Column:
        capitalized = F.concat(
            F.upper(F.left(token, F.lit(1))), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(rf"\A[{_WORD_CHARACTER}]"), capitalized).otherwise(
            token
        )

    tokens = F.regexp_extract_all(
        text, F.lit(f"[{_WORD_CHARACTER}]++|[^{_WORD_CHARACTER}]++"), 0
    )
    return F.array_join(F.transform(tokens, capitalize_token), "")


def normalize_text(text: Column | str) -> Column:
    """Trim and uppercase user-entered text for use as a grouping key. Null becomes ''."""
    return F.coalesce(F.upper(F.trim(text)), F.lit(""))


def blank_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def csv_record(*fields: Column) -> Column:
    """Build a minimally quoted CSV record. Nulls become empty fields and empty strings are quoted."""

    def encode_field(field: Column) -> Column:
        text = field.cast("string")
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.coalesce(F.when(text.rlike(r'\A\z|[,"\r\n]'), quoted), text, F.lit(""))

    return F.concat_ws(",", *map(encode_field, fields))
