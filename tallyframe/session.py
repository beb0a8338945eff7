"""SparkSession helpers. Library functions use the caller's session and never modify its configuration."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def job_session(name: str) -> Iterator[SparkSession]:
    """Yield the active session, or a new one that is stopped afterwards. Settings are left to deployment."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    for logger_name in ("tallyframe", "__main__"):
        logging.getLogger(logger_name).setLevel(logging.INFO)
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        yield active_session
    else:
        with SparkSession.builder.appName(f"tallyframe {name}").getOrCreate() as spark:
            yield spark


def clone_session(
    spark: SparkSession, overrides: Mapping[str, str | int | bool]
) -> SparkSession:
    """Create a session on the same SparkContext, copy the caller's configuration, then apply ``overrides``."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    changed_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if inherited_conf.get(key) != value
    }
    for key, value in (changed_conf | dict(overrides)).items():
        session.conf.set(key, value)
    return session
