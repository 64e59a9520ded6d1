"""Normalize tax IDs and supplier names into match keys that ignore formatting differences."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, substring_index, translate

# No code point at or above this value decomposes into an ASCII letter or digit.
_DECOMPOSITIONS_END = 0x2200


def extract_tax_id_base(tax_id: Column | str) -> Column:
    """Strip the dots and the check digit suffix (from the first hyphen onward) from a tax ID."""
    return substring_index(translate(tax_id, ".", ""), "-", 1)


@cache
def _build_accent_map() -> dict[str, str]:
    """Map each accented character to the lowercase ASCII base letter of its NFD decomposition."""
    decompositions = {
        chr(code_point): unicodedata.normalize("NFD", chr(code_point)).lower()
        for code_point in range(0x80, _DECOMPOSITIONS_END)
    }
    return {
        char: decomposed[0]
        for char, decomposed in decompositions.items()
        if re.match("[a-z]", decomposed)
    }


def normalize_name(name: Column | str) -> Column:
    """Normalize a name to a-z and 0-9, removing differences in case, accents, Unicode form and punctuation.

    Spark has no built-in Unicode normalization, so a translation table is used to avoid a Python UDF.
    """
    accent_map = _build_accent_map()
    unaccented = translate(name, "".join(accent_map), "".join(accent_map.values()))
    return lower(regexp_replace(unaccented, "[^A-Za-z0-9]", ""))
