"""Column expressions for normalizing geographic names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Suffixes to strip from county names, in order of precedence.
COUNTY_SUFFIXES = ("County", "Parish")

_CASED = r"\p{IsUppercase}\p{IsLowercase}\p{IsTitlecase}"


def title_case(text: Column | str) -> Column:
    """Trim whitespace and capitalise each sequence of letters: ``o'neil-ray`` becomes ``O'Neil-Ray``.

    ``initcap`` treats only spaces as word boundaries, so it is applied to each token separately.
    """
    tokens = F.regexp_extract_all(
        F.btrim(text, F.lit(WHITE_SPACE)), F.lit(f"[{_CASED}]+|[^{_CASED}]+"), 0
    )
    return F.array_join(F.transform(tokens, F.initcap), "")


def strip_label(name: Column | str, label: str) -> Column:
    """Title-case the text before the first occurrence of ``label``, or the whole name if ``label`` is absent."""
    return title_case(F.substring_index(name, label, 1))


def clean_county_name(name: Column | str) -> Column:
    """Strip the county suffix and title-case the name. Other suffixes, such as ``city``, are kept."""
    candidates = [
        F.when(F.contains(name, F.lit(word)), F.substring_index(name, word, 1))
        for word in COUNTY_SUFFIXES
    ]
    return title_case(F.coalesce(*candidates, name))
