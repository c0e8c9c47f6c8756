"""corpusmill: Spark-native preparation of question-and-answer corpora for language-model training.

The library is a set of pure ``DataFrame -> DataFrame`` and ``Column -> Column``
functions.  Cleaning, deduplication, token estimation, prompt templating,
reproducible splits, sharded export and run statistics are all expressed with
built-in Spark SQL functions so that Catalyst can push filters and projections
into the scan and keep the work inside whole-stage code generation.

The most used entry points are re-exported here::

    from corpusmill import CLUSTER, LOCAL, preprocess, run_preprocess, read_posts
"""

from corpusmill.config import CLUSTER, LOCAL, Profile
from corpusmill.plans.pipelines import (
    clean,
    eda_report,
    funnel_wide,
    ingest,
    ingest_sample,
    prepare_training_text,
    preprocess,
    run_preprocess,
)
from corpusmill.sources.tables import read_posts, read_table

__all__ = [
    "CLUSTER",
    "LOCAL",
    "Profile",
    "clean",
    "funnel_wide",
    "ingest",
    "preprocess",
    "read_posts",
    "read_table",
    "run_preprocess",
]
