"""Small test corpora. All words and texts are synthetic."""

import os
import random
import re

import pyarrow.parquet as pq

from tapewise.functions.sql import quoted
from tests.helpers import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "aa": "ka lo mi ta ne ru po sa".split(),
    "bb": "sch ung ver keit pf au ße ich".split(),
    "cc": "ой жи ст ва ну ща ре мы".split(),
}

# Column names that the operators use internally, plus some that need quoting.
CLASHING_COLUMNS = (
    "id root block others row lot size weight rows position draw count label score kept spans offset sequence_id "
    "n_words component_id vector piece content part peers a.b `c"
).split()


def with_job_outcome(job):
    """Decorate a test so that its ``outcome`` fixture returns the result of ``job(spark)``."""

    def decorator(test):
        test.job = job
        return test

    return decorator


def sample_folder(name="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def sample_rows(table, name="sf0.01"):
    return pq.read_table(f"{sample_folder(name)}/{table}.parquet").to_pylist()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, lang="aa"):
    rng = random.Random(seed)
    return "".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        + rng.choices([" ", ".\n"], [15, 1])[0]
        for _ in range(num_words)
    ).strip()


def perturb_text(text, seed, num_edits):
    rng = random.Random(seed)
    words = split_words(text)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def with_clashing_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS {quoted(name)}"
            for name in CLASHING_COLUMNS
            if name not in df.columns
        ),
    )


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows and add columns with clashing names."""
    return with_clashing_columns(
        make_df(
            spark,
            [(*row, *("aa", "web")[len(row) - 2 :]) for row in rows],
            DOCUMENT_SCHEMA,
        )
    )


def records(df):
    return df.toArrow().to_pylist()


def reference_components(nodes, edges):
    """Compute connected components by minimum-label propagation."""
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots
