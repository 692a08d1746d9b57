import corpus_pipeline
from cinecat.sources.storage import read_table


def test_all_stages_in_turn(spark, data_root):
    path = f"{data_root}/sf0.001"
    docs = read_table(spark, path, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, path)
        assert kept.schema.simpleString() == docs.schema.simpleString(), name
    shards = corpus_pipeline.run(spark, path)
    assert shards.columns == [*docs.columns, "shard", "slot"]
    assert 0 < shards.select("doc_id").distinct().count() < docs.count()
    assert shards.select("shard").distinct().count() == corpus_pipeline.SHARDS
