"""What every stage of the corpus pipeline drops, changes and leaves alone."""

import corpus_pipeline
from pyspark.sql import functions as F

#: Columns that the stages' operators have, too.
NAMES = ["score", "accepted", "quality", "n_words", "spans", "kept", "id", "_copy", "words"]


def test_stages_decide_about_rows_and_keep_all_columns(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").where("length(text) < 5000")
    good = docs.join(spark.read.parquet(f"{sf_small}/labels.parquet").where("quality = 1"), "doc_id", "left_semi").where("text NOT LIKE '%@%'").orderBy("doc_id").first()
    # Made up for the test: a letterless text, a text of a few words, a near copy, and an address in a sound text.
    made = [(900_001, "12 34 -- 56"), (900_002, "Too short."), (900_003, good.text + " indeed"), (900_004, " ".join(reversed(good.text.split(" "))) + " Write to somebody@mail.example now.")]
    made = [(i, text, good.lang, good.source, len(text)) for i, text in made]
    docs = docs.union(spark.createDataFrame(made, docs.schema)).withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in NAMES})
    before = {r.doc_id: r for r in docs.collect()}
    gone = []
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, sf_small)
        rows = {r.doc_id: r for r in docs.collect()}
        gone.append(set(before) - set(rows))
        for i, row in rows.items():
            changed = {c for c in row.asDict() if row[c] != before[i][c]}
            assert changed <= ({"text"} if name == "personal data" else set()), (name, i, changed)
        before = rows
    assert 900_001 in gone[0] and 900_002 in gone[0] | gone[1] and 900_003 in gone[2] and not gone[3]
    assert good.doc_id in before and "<EMAIL>" in before[900_004].text and "somebody" not in before[900_004].text
    pieces = corpus_pipeline.STAGES[4][1](spark, docs, sf_small)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == set(before)
