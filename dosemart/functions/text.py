"""Case, accent and whitespace normalization for names."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, reflect, regexp_replace, trim, upper, when

# Spark has no Unicode decomposition function, but ships ICU; calling it keeps the work in the JVM.
_NORMALIZER = "com.ibm.icu.text.Normalizer"

ANY_WHITE_SPACE = r"\p{IsWhite_Space}"


def plain_form(column: str, spacing: str = ANY_WHITE_SPACE) -> Column:
    """Uppercase the text, strip accents, and collapse and trim whitespace.

    `spacing` is a regex that matches a single word-separator character.
    """
    text = col(column)
    decomposed = reflect(lit(_NORMALIZER), lit("decompose"), text, lit(False))
    unaccented = upper(regexp_replace(decomposed, r"\p{M}+", ""))
    return when(text.isNotNull(), trim(regexp_replace(unaccented, f"{spacing}+", " ")))
