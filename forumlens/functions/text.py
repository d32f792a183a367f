"""Text column functions: word counts, tag lists and cleaned titles.

All are compositions of Spark built-ins, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that a title cleaner turns into spaces, and the character class it keeps.
TITLE_SPACE_CHARS = r"[/(){}\[\]|@,;]"
TITLE_DROP_CHARS = r"[^0-9a-z #+_]"


def word_count(body: Column) -> Column:
    """Pieces after splitting at every single space: ``'a  b'`` is 3, ``''`` is 1, null stays null."""
    return F.when(body.isNotNull(), F.size(F.split(body, " ", -1)))


def parse_tags(tags: Column) -> Column:
    """``'<c++><k-means>'`` to ``['c++', 'k-means']``.

    Deletes ``<``, turns ``>`` into a space and splits on white space, keeping order,
    case and repeats. Null stays null; an empty string gives an empty list.
    """
    return F.regexp_extract_all(F.translate(tags, "><", " "), F.lit(r"\S+"), 0)


@lru_cache(maxsize=1)
def default_stop_words() -> tuple[str, ...]:
    """Spark's bundled English stop-word list (181 words).

    Read from the machine-learning library that ships with PySpark, so no running
    session is needed; falls back to asking the JVM.
    """
    import glob
    import os
    import zipfile

    import pyspark

    homes = [os.environ.get("SPARK_HOME", ""), os.path.dirname(pyspark.__file__)]
    jars = [j for h in homes if h for j in glob.glob(os.path.join(h, "jars", "spark-mllib_*.jar"))]
    for jar in jars[:1]:
        with zipfile.ZipFile(jar) as z:
            text = z.read("org/apache/spark/ml/feature/stopwords/english.txt").decode("utf-8")
        return tuple(w for w in text.split("\n") if w)
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def clean_title_sql(column: str, stop_words: Sequence[str] | None = None) -> str:
    """The same cleaning as :func:`clean_title`, as DuckDB SQL (used as a test oracle)."""
    stops = list(default_stop_words() if stop_words is None else stop_words)
    stop_list = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in stops) + "]::VARCHAR[]"
    return (
        "array_to_string(list_filter(string_split(regexp_replace(regexp_replace(lower("
        f"{column}), '[/(){{}}\\[\\]|@,;]', ' ', 'g'), '[^0-9a-z #+_]', '', 'g'), ' '), "
        f"lambda w: w <> '' AND NOT list_contains({stop_list}, w)), ' ')"
    )


def title_tokens(title: Column, stop_words: Sequence[str] | None = None) -> Column:
    """Cleaned title words as an array (repeats kept, empty pieces and stop words dropped).

    Lower-case; each of ``/ ( ) { } [ ] | @ , ;`` becomes a space; everything other
    than ``0-9 a-z``, space, ``#``, ``+`` and ``_`` is deleted; split on spaces.
    """
    stops = list(default_stop_words() if stop_words is None else stop_words)
    cleaned = F.regexp_replace(
        F.regexp_replace(F.lower(title), TITLE_SPACE_CHARS, " "), TITLE_DROP_CHARS, ""
    )
    words = F.split(cleaned, " ", -1)
    return F.filter(words, lambda w: ~w.isin("", *stops))


def clean_title(title: Column, stop_words: Sequence[str] | None = None) -> Column:
    """The cleaned title as text: its words joined by single spaces (``''`` when none)."""
    return F.array_join(title_tokens(title, stop_words), " ")
