from collections import Counter

import corpus_pipeline
from footfall.llm.vocabulary import load_vocabulary
from footfall.scratch import materialize
from tests.llm.corpus import make_documents_df, generate_text, write_corpus
from tests.support import collect_rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    original = generate_text("original", 4000)
    shared = generate_text("shared", 60)
    item = generate_text("item", 25)
    clean_rows = [
        (1, original),
        (2, generate_text("long", 20_000)),
        (None, "kalo no id"),
    ]
    rows = [
        *clean_rows,
        clean_rows[0],
        (3, None),
        (4, "1 2 3", None, None),
        (5, original + " more"),
        (6, f"{generate_text('own', 300)}\n{shared} after"),
        (7, shared),
        (8, f"It asks: {item.upper().replace('Ö', 'ö').replace('É', 'é')}"),
    ]
    data_dir = write_corpus(tmp_path, items=[(1, item)])
    docs_df, dropped_ids = make_documents_df(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir))
        assert docs_df.columns == input_df.columns or name == "bpe_encoding"
        id_counts = [
            Counter(row[0] for row in collect_rows(df)) for df in (input_df, docs_df)
        ]
        dropped_ids[name] = sorted(id_counts[0] - id_counts[1])
    assert list(dropped_ids.values()) == [[3, 4], [1, 5], [7], [8], []]

    result = collect_rows(docs_df.select("doc_id", "text", "token_ids"))
    assert {row[:2] for row in result} == {
        *clean_rows,
        (6, f"{generate_text('own', 300)}\nafter"),
    }
    vocabulary = load_vocabulary()
    assert all(
        token_ids == vocabulary.encode(text).tolist() for _, text, token_ids in result
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert result.columns == [
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "text",
        "n_tokens",
    ]
    assert result.isEmpty()
