"""The corpus pipeline from raw documents to piece ids."""

import corpus_pipeline


def test_stages_keep_columns_and_rows_make_sense(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, apply in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stage(apply(spark, docs, odd), f"test-{name}")
        assert docs.columns == columns
        assert 0.8 * before < docs.count() <= before
    assert docs.where("text like '%@mail%'").count() == 0
    last = corpus_pipeline.run(spark, odd)
    assert last.where("size(piece_ids) != n_pieces").count() == 0 and last.count() > 0


def test_unlearned_languages_go(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    finnish = (
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja "
        "omatunto, ja heidän on toimittava toisiaan kohtaan veljeyden hengessä."
    )
    more = docs.union(spark.createDataFrame([(-1, finnish, None)], docs.schema))
    kept = {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, more, sf001).select("doc_id").collect()}
    lettered = docs.where("text rlike '\\\\p{L}'")
    assert kept == {r["doc_id"] for r in lettered.select("doc_id").collect()}
