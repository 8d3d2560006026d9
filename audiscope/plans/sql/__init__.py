"""Expected-result SQL of the reports, one file per report, named after it.

The statements run on DuckDB over views named after the input tables
(video_comments, audience_rules, comment_csv_lines).  Tests compare each
report with its statement.  ``{{STOP_WORDS}}`` in a statement stands for
the stop list of the term reports, written as a list literal.
"""

from __future__ import annotations

import glob
import os
import zipfile
from functools import lru_cache
from importlib import resources

from audiscope.config import EXTRA_STOP_WORDS

_STOP_LIST_ENTRY = "org/apache/spark/ml/feature/stopwords/english.txt"


@lru_cache(maxsize=1)
def spark_english_stop_words() -> tuple[str, ...]:
    """Spark ML's default English stop list, read from the installed MLlib jar."""
    import pyspark

    jars = glob.glob(os.path.join(os.path.dirname(pyspark.__file__), "jars", "spark-mllib_*.jar"))
    if not jars:
        raise FileNotFoundError("no Spark MLlib jar next to the pyspark package")
    with zipfile.ZipFile(jars[0]) as jar:
        return tuple(jar.read(_STOP_LIST_ENTRY).decode("utf-8").split())


def stop_list_literal() -> str:
    words = list(dict.fromkeys(spark_english_stop_words() + EXTRA_STOP_WORDS))
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


def load(name: str) -> str:
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    if "{{STOP_WORDS}}" in text:
        text = text.replace("{{STOP_WORDS}}", stop_list_literal())
    return text


def statements() -> dict[str, str]:
    """Every statement by name; those with a stop list are left out where Spark's list cannot be read."""
    found = {}
    for name in names():
        try:
            found[name] = load(name)
        except FileNotFoundError:
            continue
    return found


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
