"""All stages on odd rows, and stages beside columns with the names they use themselves."""

import random

import numpy as np
import pytest

import corpus_pipeline
from spcflow.llm import decontamination, language, mixing, near_duplicates
from spcflow.llm.tokens import PieceEncoder, Pieces

ONE, TWO = "the of and with this that is are house water".split(), "der die und das ist nicht ein zu haus wasser".split()


def prose(seed, n, words=ONE):
    return " ".join(random.Random(seed).choices([a + b for a in words for b in words], k=n))


def rows():
    made = [(i, prose(i, 60, ONE if i % 3 else TWO), "en" if i % 3 else "de", "web" if i % 5 else "books") for i in range(60)]
    odd = [(None, prose(900, 30), None, None), (901, None, "en", "web"), (902, "", None, None), (903, "!!! ❤️ 1️⃣", "en", "web"),
           (904, prose(904, 30_000), "en", None), (905, "house", "en", "web"), (905, "house", "en", "web"), (906, made[7][1], "en", "web")]
    return [(*r, len(r[1] or "")) for r in made + odd]


def test_the_pipeline_on_odd_rows(spark, documents, scratch_dir):
    documents(rows()).write.parquet(f"{scratch_dir}/documents.parquet")
    item = " ".join(prose(1, 60).split()[10:25])
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = corpus_pipeline.materialize(docs, f"test-{name}")
        kept[name] = [r.doc_id for r in docs.collect()]
    assert not {901, 902, 903} & set(kept["language"]) and {None, 904, 905} <= set(kept["language"])
    assert len(set(kept["near_duplicates"]) & {7, 906}) == 1 and kept["near_duplicates"].count(905) == 1
    assert set(range(60)) - {1} <= set(kept["benchmark"]) | {7}
    out = corpus_pipeline.run(spark, scratch_dir).collect()
    assert sorted(r.doc_id or -1 for r in out) == sorted(i or -1 for i in kept["mixing"])
    documents([]).write.parquet(f"{scratch_dir}/none/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{scratch_dir}/none").count() == 0


TAKEN = ["own_print", "hit", "hit_runs", "of_source", "draws", "cdf", "identity", "n", "place", "found", "row", "_source", "_print"]


def test_columns_with_names_of_their_own_stay(spark, documents):
    table = documents([r[:4] for r in rows()][:30])
    table = table.selectExpr("*", *[f"concat('{name}', doc_id) as `{name}`" for name in TAKEN])
    benchmark = spark.createDataFrame([(1, " ".join(prose(1, 60).split()[10:25]))], "item_id long, text string")
    model = language.learn_languages(table)
    for result in (language.identify_languages(table, model), near_duplicates.one_of_each(table), mixing.mix_sources(table),
                   decontamination.remove_contamination(table, benchmark, max_coverage=1)):
        found = result.collect()
        assert found and all(r[name] == f"{name}{r.doc_id}" for r in found for name in TAKEN)


@pytest.mark.parametrize("text", ["❤️", "1️⃣", "́", "12 34", "…"])
def test_texts_without_letters_have_no_language(documents, text):
    model = language.learn_languages(documents([r[:3] for r in rows()[:60]]))
    found = language.identify_languages(documents([(1, text), (2, text + " house water this")]), model).collect()
    assert [(r.lang_pred, r.score) for r in found] == [("und", 0.0), ("en", 1.0)]


def test_a_benchmark_in_parts_hits_the_same(spark, documents, monkeypatch):
    items = [(i, " ".join(prose(i, 60).split()[5:5 + n])) for i, n in ((1, 30), (2, 12), (4, 3), (5, 18), (7, 25), (8, 0))]
    # Two items that overlap in one document, and one id twice.
    items += [(10, " ".join(prose(1, 60).split()[20:40])), (10, " ".join(prose(11, 60).split()[:15])), (None, prose(13, 11))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = documents([*[r[:4] for r in rows()], (7, prose(7, 60)), (77, prose(13, 11))])

    def results():
        return (sorted(map(tuple, decontamination.contamination(table, benchmark).collect()), key=repr),
                sorted(map(tuple, decontamination.remove_contamination(table, benchmark, max_coverage=0.7).collect()), key=repr))
    whole = results()
    monkeypatch.setattr(decontamination, "PART_CHARS", 150)
    assert len(list(decontamination.indexes(benchmark, 10))) > 5
    assert results() == whole and any(r[5] for r in whole[0])


def test_cutting_takes_one_python_worker_a_task(spark, documents):
    # Made-up text: accents and emoji count as one character each.
    text = "Ä 😀, x! " + " ".join(f"w{i}" for i in range(12)) + " — é; " + " ".join(f"v{i}" for i in range(10)) + "."
    benchmark = spark.createDataFrame([(1, " ".join(f"W{i}" for i in range(12))), (2, " ".join(f"v{i}" for i in range(10)))],
                                      "item_id long, text string")
    cleaned = decontamination.remove_contamination(documents([(1, text), (2, None), (3, "x")]), benchmark, max_coverage=1)
    assert {r.doc_id: r.text for r in cleaned.collect()} == {1: "Ä 😀, x!  — é; .", 2: None, 3: "x"}
    assert cleaned._jdf.queryExecution().executedPlan().toString().split("\n\n")[0].count("ArrowEvalPython") == 1


def test_pieces_have_the_ids_of_the_whole_text():
    import os
    encoder = PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder.known = Pieces(encoder.encode_piece, 8)
    for text in ["Hello, WORLD. ẖ H̱ J̌ KK K,", "a<|endoftext|>b <|ENDOFTEXT|> x", "don't I'LL. ok... ab., (x). 3.14, A1", "É, Ü. ß İstanbul ΣΑΣ",
                 "x y\x1cz\x85q\x00", "", "...", ". ,", "　漢字。 a.b,c d,.", " ".join(str(i) + "th, word" for i in range(50))]:
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode([text])[0], encoder.dtype).tolist() == ids
