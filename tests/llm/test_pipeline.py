import pyarrow as pa
import pytest

import corpus_pipeline
from regweave.llm.corpus import read_table
from regweave.llm.order_minhash import OrderMinHash, sketch_texts
from regweave.llm.queries import benchmark_contamination, secrets_by_ownership
from tests.llm.texts import (
    documents,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
    words,
)

CLEAN, TOXIC = range(100, 190), range(200, 245)
COPY, NEAR_COPY, LEAK = 300, 301, 302


def write_folder(spark, folder, rows):
    labels = [(k, int(k in TOXIC)) for k in (*CLEAN, *TOXIC)]
    tables = {
        "documents": with_clashing_columns(documents(spark, rows)),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(0, generate_prose(999, 30))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        *((k, generate_prose(k)) for k in CLEAN),
        # "zorkface" is a synthetic toxic term.
        *((k, f"{generate_prose(k)} What a zorkface.") for k in TOXIC),
        (COPY, generate_prose(100)),
        (NEAR_COPY, f"{generate_prose(101)} And more."),
        (LEAK, f"{generate_prose(LEAK)} {generate_prose(999, 30)}"),
        *edge_case_rows(),
    ]
    return write_folder(spark, tmp_path_factory.mktemp("corpus"), rows)


def test_drops_near_duplicates_sharing_only_a_frequent_passage(spark, tmp_path):
    passage, bodies = words(0, 40), [words(k, 60) for k in range(1, 1501)]
    # Replace every fifth word so a near-duplicate's body shares no 5-gram with the original's.
    bodies += [
        [w if n % 5 else f"x{k}x{n}" for n, w in enumerate(bodies[k])]
        for k in range(300)
    ]
    texts = [" ".join(passage + body) for body in bodies]
    keys, _ = sketch_texts(pa.array(texts), OrderMinHash())
    duplicate_ids = {1500 + k for k in range(300) if any(keys[k] == keys[1500 + k])}
    docs = documents(spark, list(enumerate(texts)))
    deduped = corpus_pipeline.remove_near_duplicates(spark, docs, str(tmp_path))
    assert (
        len(duplicate_ids) > 290
        and {row.doc_id for row in deduped.collect()}
        == set(range(1800)) - duplicate_ids
    )


def test_each_stage_transforms_rows_and_preserves_schema(spark, folder, tmp_path):
    docs = read_table(spark, folder, "documents")
    input_dtypes = docs.dtypes
    ids = [[row.doc_id for row in docs.collect()]]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        ids.append([row.doc_id for row in docs.select("doc_id").collect()])
    dropped = [set(before) - set(after) for before, after in zip(ids, ids[1:])]
    assert dropped[:3] == [set(TOXIC), {2, 3, COPY, NEAR_COPY}, {LEAK}]
    assert ids[4].count(4) > 0 and max(map(ids[4].count, CLEAN)) == 2
    assert sorted(ids[5], key=str) == sorted(ids[4], key=str)


def test_write_mix_writes_token_files_and_schedule(spark, tmp_path):
    mixed = documents(
        spark, [(k, generate_prose(k), "en", "ab"[k % 2]) for k in range(6)] * 2
    )
    stored = corpus_pipeline.write_mix(mixed, str(tmp_path / "tokens"))
    schedule = (
        spark.read.parquet(str(tmp_path / "tokens/schedule"))
        .orderBy("position")
        .collect()
    )
    assert sorted(row.doc_id for row in schedule) == sorted(
        row.doc_id for row in stored.collect()
    )
    assert [row.epoch for row in schedule] == [0] * 6 + [1] * 6


def test_empty_input_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(spark, tmp_path, [])).count() == 0


@pytest.mark.parametrize("query", [secrets_by_ownership, benchmark_contamination])
def test_scans_run_without_python_workers(spark, folder, query, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "/no/such/python")
    assert query(spark, folder).distinct().count() > len(CLEAN)
