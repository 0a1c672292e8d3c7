"""The stages that clean a corpus, one after the other, on made-up documents with odd ids."""

import corpus_pipeline
from stagewise.llm.credentials import mask_credentials
from stagewise.session import new_run_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(name, count=60):
    return " ".join(f"{name}{i}" for i in range(count))


# Made-up texts: an insult, near copies, a benchmark passage and credentials that open nothing.
INSULT = "vile grubnark loathsome twerpling "
ROWS = [
    (1, _prose("plain")),
    (2, _prose("copied")),
    (3, _prose("copied") + " end"),
    (None, _prose("copied")),
    (None, INSULT + _prose("late", 5)),
    (4, _prose("leak") + " " + _prose("exam", 20)),
    (5, "secret: passport then my passport is lost; token=abcdef and token=abcdefghijk"),
    (6, None),
    (7, ""),
    (8, _prose("shared")),
    (8, _prose("other")),
    (8, _prose("other")),
    (9, "İstanbul " + _prose("city")),
]


def _stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def test_every_stage_judges_each_row_by_its_text(spark):
    folder = new_run_dir(spark, "pipeline_test")
    labelled = [(100 + i, (INSULT if i % 2 else "") + _prose(f"x{i}y", 30)) for i in range(80)]
    rows = [(i, text, "en", f"s{k % 3}", len(text or "")) for k, (i, text) in enumerate(ROWS + labelled)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(text.startswith(INSULT))) for i, text in labelled]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, _prose("exam", 20))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        kept[name] = [(r.doc_id, r.text) for r in docs.collect() if "text" in docs.columns]
    assert not any((text or "").startswith(INSULT) for _, text in kept["toxicity"])
    assert len(kept["toxicity"]) == len(ROWS) - 1 + 40
    texts = [text for _, text in kept["n-gram Jaccard join"]]
    assert sum((t or "").startswith("copied0") for t in texts) == 1
    assert sorted(t[:6] for i, t in kept["n-gram Jaccard join"] if i == 8) == ["other0", "shared"]
    assert {i for i, _ in kept["n-gram Jaccard join"]} - {i for i, _ in kept["benchmark decontamination"]} == {4}
    masked = dict(kept["secret scans"])
    assert masked[5] == "secret: [SECRET] then my passport is lost; token=[SECRET] and token=[SECRET]"
    assert (masked[6], masked[7]) == (None, "")
    packed = {r.doc_id for r in docs.collect()}
    assert {5, 6, 7, 8, 9} <= packed and not {4} & packed
    assert docs.count() == len(kept["secret scans"])
    assert corpus_pipeline.run(spark, folder).count() == docs.count()


def test_stages_take_an_empty_table(spark):
    none = spark.createDataFrame([], DOCS)
    assert _stage("secret scans")(spark, none, "").collect() == []
    assert _stage("n-gram Jaccard join")(spark, none, "").collect() == []


def test_masks_stand_where_values_were_found(spark):
    key = "AKIA" + "Q" * 16  # made up
    rows = [
        (1, f"é token={key} {key}", "a", "x"),
        (1, "password: hunter22,password: hunter23", "b", "y"),
        (None, "api_key='zzzzzz'", None, "z"),
        (2, None, "c", "w"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, spans string")
    masked = mask_credentials(docs)
    assert masked.columns == docs.columns
    assert {r.text: r.spans for r in masked.collect()} == {
        "é token=[SECRET] [SECRET]": "x",
        "password: [SECRET],password: [SECRET]": "y",
        "api_key='[SECRET]'": "z",
        None: "w",
    }
