"""Streaming jobs: several batches, a stop and restart, and late rows."""

import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from marquee.operators.cleaning import clean_movies
from marquee.operators.merge import upsert_by_key
from marquee.sources.landing import parse_documents, usable_documents
from marquee.sources.tables import read_catalog, read_responses
from marquee.streaming import responses as st


def split_responses(src: str, dest: str, parts: int) -> None:
    """Copy the responses into ``parts`` files, in stored order, as they would arrive."""
    table = pq.read_table(src)
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(dest, f"part-{i:03d}.parquet"))


def test_landing_survives_a_restart(spark, sf001, tmp_path):
    src = os.path.join(sf001, "fetch_responses.parquet")
    incoming = str(tmp_path / "incoming")
    split_responses(src, incoming, 6)
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    first = st.start_landing(st.read_response_stream(spark, incoming, 1), landing, ckpt)
    first.processAllAvailable()
    first.stop()
    # Drop the record of the last finished batch so the restart replays it.
    commit_dir = os.path.join(ckpt, "commits")
    last = max(int(n) for n in os.listdir(commit_dir) if n.isdigit())
    aside = tmp_path / "moved-commit"
    aside.mkdir()
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commit_dir, name)):
            shutil.move(os.path.join(commit_dir, name), str(aside / name))
    again = st.start_landing(st.read_response_stream(spark, incoming, 1), landing, ckpt)
    again.awaitTermination()
    got = st.read_landed(spark, landing)
    want = usable_documents(read_responses(spark, src))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert len(spark.read.text(os.path.join(landing, "lines")).collect()) == want.count()


def expected_catalog(spark, tables_dir):
    responses = read_responses(spark, os.path.join(tables_dir, "fetch_responses.parquet"))
    docs = usable_documents(responses, keep=("fetched_at",))
    parsed = parse_documents(docs, keep=("response_id", "fetched_at")).filter("id IS NOT NULL")
    newest = (parsed.groupBy("id")
              .agg(F.max_by(F.struct(*parsed.columns), F.struct("fetched_at", "response_id"))
                   .alias("r")).select("r.*"))
    cleaned = clean_movies(newest.drop("response_id", "fetched_at"))
    base = read_catalog(spark, os.path.join(tables_dir, "movie_catalog.parquet"))
    return upsert_by_key(base, cleaned, "id")


def test_catalog_upkeep_matches_newest_record_per_movie(spark, sf001, tmp_path):
    src = os.path.join(sf001, "fetch_responses.parquet")
    incoming = str(tmp_path / "incoming")
    # Reversed batches: every older snapshot arrives after the newer one.
    split_responses(src, incoming, 5)
    names = sorted(os.listdir(incoming))
    for i, name in enumerate(reversed(names)):
        os.rename(os.path.join(incoming, name), os.path.join(incoming, f"r-{i:03d}.parquet"))
    base = os.path.join(sf001, "movie_catalog.parquet")
    work, ckpt = str(tmp_path / "work"), str(tmp_path / "ckpt")
    first = st.start_catalog_upkeep(st.read_response_stream(spark, incoming, 1), base, work, ckpt)
    first.processAllAvailable()
    first.stop()
    # A new checkpoint reads all batches again into the table as it is.
    for checkpoint in (ckpt, str(tmp_path / "other")):
        again = st.start_catalog_upkeep(st.read_response_stream(spark, incoming, 1), base, work, checkpoint)
        again.awaitTermination()
    got = st.current_catalog(spark, work)
    want = expected_catalog(spark, sf001)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
