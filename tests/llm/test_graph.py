"""Which tables may be broadcast: driver memory depends on rows, not on the size of files."""

from tillhouse.llm import graph, jaccard


def plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_large_tables_are_not_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(graph, "BROADCAST_ROWS", 50)
    small, large = (graph.materialize(spark.range(n), "ids") for n in (50, 51))
    assert "BroadcastHashJoin" in plan(spark.range(1000).join(graph.small_or_shuffled(small), "id"), capsys)
    assert "Broadcast" not in plan(spark.range(1000).join(graph.small_or_shuffled(large), "id"), capsys)


def test_places_are_shuffled_and_only_ids_broadcast(spark, capsys):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c")], "doc_id long, text string")
    held = graph.materialize(spark.createDataFrame([(2, [5]), (3, [6, 7])], "doc_id long, places array<long>"), "places")
    texts = jaccard.texts_with_places(docs, held)
    joins = [line for line in plan(texts, capsys).splitlines() if "Join" in line]
    assert ["SortMergeJoin" in j and "Inner" in j for j in joins] == [True, False]
    assert "BroadcastHashJoin" in joins[1] and "LeftSemi" in joins[1]
    assert sorted((r.doc_id, r.text, r.places) for r in texts.collect()) == [(2, "b", [5]), (2, "b", [5]), (3, "c", [6, 7])]
