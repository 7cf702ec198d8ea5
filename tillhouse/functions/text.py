"""Text cleansing helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word ends after any character that is not a letter, a digit or an apostrophe.
_AFTER_WORD_BREAK = r"(?<=[^\p{L}\p{N}'])"


def title_case(c: Column | str) -> Column:
    """Title-case text: a letter is upper case when it is first or follows a
    character that is not a letter, digit or apostrophe, else lower case.

    Unlike Spark's ``initcap`` (which only breaks words at white space), a
    hyphen, underscore or tab also starts a new word, so ``kids_wear`` becomes
    ``Kids_Wear`` while ``o'rovanda`` becomes ``O'rovanda``.  Built from
    ``split``/``transform``/``array_join`` so it stays inside the JVM.
    """
    c = F.col(c) if isinstance(c, str) else c
    pieces = F.split(c, _AFTER_WORD_BREAK)
    cased = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
    )
    return F.array_join(cased, "")
