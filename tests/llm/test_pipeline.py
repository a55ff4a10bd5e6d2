import random

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from crewhouse.llm.packing import TOKEN_ID_DTYPE
from crewhouse.llm.queries import resolve_tokenizer_path
from crewhouse.session import materialize
from tests.llm.support import make_edge_case_rows, prose, add_conflicting_columns
from tests.support import make_arrow_table, collect_sorted_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_input_folder(path, texts, labels=(), benchmark=()):
    docs = [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in texts
    ]
    pq.write_table(make_arrow_table(DOCUMENTS_SCHEMA, docs), path / "documents.parquet")
    pq.write_table(
        make_arrow_table("doc_id bigint, toxic int", labels), path / "labels.parquet"
    )
    pq.write_table(
        make_arrow_table("item_id bigint, text string", benchmark),
        path / "benchmark.parquet",
    )
    return str(path)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    rng = random.Random(18)
    texts, benchmark_text = {i: prose(rng, 100) for i in range(100)}, prose(rng, 30)
    # The insult and the email address are synthetic test data.
    texts |= {i: texts[i] + " Snarfy!" for i in range(12)}
    texts |= {
        20: texts[21] + " More.",
        22: texts[21],
        30: f"{texts[30]} {benchmark_text}",
        40: "Ask ann@example.org today.",
    }
    rows = [*texts.items(), *make_edge_case_rows(100), (None, "no id")]
    input_dir = write_input_folder(
        tmp_path, rows, [(i, int(i < 12)) for i in range(2, 90)], [(1, benchmark_text)]
    )

    docs, removed = (
        add_conflicting_columns(spark.read.parquet(f"{input_dir}/documents.parquet")),
        {},
    )
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        output = materialize(stage(spark, docs, input_dir), name)
        assert output.dtypes == docs.dtypes
        removed[name], docs = [
            row[0]
            for row in collect_sorted_rows(
                docs.select("doc_id").exceptAll(output.select("doc_id"))
            )
        ], output
    assert removed == {
        "toxicity": list(range(12)),
        "near_duplicates": [21, 22],
        "decontamination": [30],
        "pii": [],
    }
    assert set(collect_sorted_rows(docs, "doc_id", "text")) - set(rows) == {
        (40, "Ask [EMAIL] today.")
    }
    assert docs.filter("doc_id = 40").first()["n_chars"] == 18

    packed = corpus_pipeline.run(spark, input_dir)
    assert collect_sorted_rows(packed) == collect_sorted_rows(
        corpus_pipeline.pack(spark, docs, input_dir)
    )
    ids = np.frombuffer(
        packed.filter("doc_id = 40").first()["ids"], TOKEN_ID_DTYPE
    ).tolist()
    assert (
        Tokenizer.from_file(resolve_tokenizer_path()).decode(ids[:-1])
        == "Ask [EMAIL] today."
    )


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_input_folder(tmp_path, [])).count() == 0
