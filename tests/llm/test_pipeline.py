import zlib

import pytest

import corpus_pipeline
from tallyhouse.execution import materialize
from tallyhouse.llm import queries
from tests.llm.corpus import collect_by_id, generate_text
from tests.llm.test_classifiers import generate_toxic_text

DOCUMENT_SCHEMA = (
    "doc_id long, text string, lang string, n_chars long, removed string, score string"
)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    passage = generate_text(900, 60)
    benchmark_text = generate_text(901, 25)
    long_text = generate_text(902, 20_000)
    texts = {
        n: generate_toxic_text(n) if n % 3 == 0 else generate_text(n, 120)
        for n in range(150)
    }
    texts |= {
        200: long_text,
        201: long_text,
        202: f"{long_text} more",
        203: None,
        204: "",
    }
    texts |= {
        205: f"{generate_text(903, 200)} {passage}",
        206: f"{passage} {generate_text(904, 200)}",
        207: passage,
    }
    texts |= {208: f"{generate_text(905, 100)} {benchmark_text}", None: "no id"}
    rows = [
        (n, text, None, text and len(text) or 0, "x", "y") for n, text in texts.items()
    ]
    spark.createDataFrame(rows + rows[1:2], DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(n, int(n % 3 == 0), n % 2) for n in range(120)]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return data_dir


def test_each_stage_removes_expected_documents(spark, planted):
    docs_df = queries.read_table(spark, planted, "documents")
    input_dtypes = docs_df.dtypes
    doc_ids = set(collect_by_id(docs_df))
    removed_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, planted))
        rows_by_id = collect_by_id(docs_df)
        assert docs_df.dtypes == input_dtypes
        removed_ids_by_stage.append(doc_ids - rows_by_id.keys())
        doc_ids = set(rows_by_id)
    assert removed_ids_by_stage == [
        set(range(0, 150, 3)),
        {201, 202, 204},
        {207},
        {208},
    ]
    assert docs_df.count() == len(rows_by_id)
    assert tuple(rows_by_id[206]) == (
        206,
        generate_text(904, 200),
        None,
        len(generate_text(904, 200)),
        "x",
        "y",
    )
    encoded = (
        corpus_pipeline.encode(spark, docs_df, planted).drop("piece_ids").collect()
    )
    assert {row.doc_id for row in encoded} == doc_ids and all(
        row.round_trip for row in encoded
    )


def test_empty_input_returns_empty_result(spark, planted, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        queries.read_table(spark, planted, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    "query, label, folds, fold",
    [
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 4, 2),
    ],
)
def test_held_out_accuracy_on_both_classes(spark, test_data, query, label, folds, fold):
    data_dir = str(test_data / "sf0.1")
    rows = (
        query(spark, data_dir)
        .join(queries.read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    for label_value in (0, 1):
        is_correct = [
            row.predicted == label_value
            for row in rows
            if row.held_out and row[label] == label_value
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct)


def test_shard_and_fingerprint_digests(spark, planted):
    texts = {
        n: row.text
        for n, row in collect_by_id(
            queries.read_table(spark, planted, "documents")
        ).items()
    }
    for row in queries.document_shards(spark, planted).collect():
        text_bytes = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 16,
            None if row.doc_id == 203 else zlib.crc32(text_bytes),
        )
        assert 0 <= row.shard < 40 and row.grown_shard in (row.shard, 40)
    assert collect_by_id(queries.simhash_duplicates(spark, planted))[204][1:] == (
        "0" * 16,
        203,
        False,
    )
