"""The streams land the same events however the answer log is stored."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

from surveylake.plans import jobs
from surveylake.sources.tables import read_table


def _source(spark, sf_small: str, scratch: str, folder: bool) -> str:
    root = tempfile.mkdtemp(prefix="log-", dir=scratch)
    shutil.copy(f"{sf_small}/questions.parquet", root)
    if folder:
        read_table(spark, sf_small, "answer_events").repartition(3).write.parquet(f"{root}/answer_events.parquet")
    else:
        shutil.copy(f"{sf_small}/answer_events.parquet", root)
    return root


def _ids(df) -> list[int]:
    return sorted(r.event_id for r in df.select("event_id").collect())


def test_a_folder_of_parts_lands_like_one_file(spark, sf_small, scratch):
    parts, single = (_source(spark, sf_small, scratch, folder) for folder in (True, False))
    expected = _ids(jobs._valid(spark, sf_small))
    assert len(expected) > 0
    assert _ids(jobs.ingest_answer_events(spark, parts)) == expected
    assert _ids(jobs.ingest_answer_events(spark, single)) == expected
    assert jobs.latest_answers(spark, parts).count() == jobs._current(spark, sf_small).count()


def test_a_replaced_file_lands_its_new_events(spark, sf_small, scratch):
    root = _source(spark, sf_small, scratch, folder=False)
    log = f"{root}/answer_events.parquet"
    read_table(spark, sf_small, "answer_events").where("event_id % 2 = 0").coalesce(1).write.parquet(f"{root}/half")
    os.replace(glob.glob(f"{root}/half/part-*")[0], log)
    first = _ids(jobs.ingest_answer_events(spark, root))
    shutil.copy(f"{sf_small}/answer_events.parquet", f"{root}/new")
    os.replace(f"{root}/new", log)
    grown = _ids(jobs.ingest_answer_events(spark, root))
    assert len(first) < len(grown)
    assert grown == _ids(jobs._valid(spark, sf_small))
