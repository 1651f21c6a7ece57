from revsense.llm import corpus, decontamination
from revsense.llm.decontamination import drop_leaks, find_leaks
from revsense.session import materialize

SCHEMA = "doc_id long, text string, item_id string"
QUESTION = "Yesterday Anna bought 12 apples and 3.5 kg of flour, then Anna gave 12 apples to Bob before lunch."
PLAIN = "The old river bends twice around the quiet mill before it meets the sea at dawn"


def leaks(spark, docs, items=((1, QUESTION), (2, PLAIN), (3, "short item only"), (4, None), (5, ""))):
    rows = [(i, t, "clash") for i, t in enumerate(docs)]
    found = find_leaks(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(list(items), "item_id long, text string"))
    return {(r.doc_id, r.item_id): r for r in found.collect()}


def test_whole_and_reparameterised_items_are_found(spark):
    changed = QUESTION.replace("12", "40").replace("3.5", "7").replace("Anna", "Maria").replace("Bob", "Jim")
    mixed = QUESTION.replace("12", "40", 1)
    got = leaks(spark, [f"Before. {QUESTION} After.", changed, mixed, f"intro {PLAIN.upper()}!", "nothing of the kind here", None, "",
                        "word " * 30000 + PLAIN, "a SHORT, item; only this", PLAIN])
    assert set(got) == {(0, 1), (1, 1), (3, 2), (7, 2), (8, 3), (9, 2)}
    assert got[1, 1].reparameterised and not got[0, 1].reparameterised
    assert got[0, 1].share == 1 and got[9, 2].share == 1


def test_other_questions_of_the_same_template_hide_no_item(spark):
    sibling = QUESTION.replace("12", "40").replace("3.5", "7").replace("Anna", "Maria")
    got = leaks(spark, [f"{QUESTION} {sibling}", f"{sibling} {QUESTION.replace('12', '40', 1)}", QUESTION.replace("flour", "fine white flour")])
    assert set(got) == {(0, 1), (1, 1), (2, 1)}
    assert got[0, 1].share == 1 and not got[0, 1].reparameterised
    assert got[1, 1].share == 1 and got[1, 1].reparameterised


def test_names_that_begin_sentences_can_change(spark):
    item = "Anna has 5 red apples. Anna buys 3 more apples. Anna eats 2 of them. How many are left?"
    changed = item.replace("Anna", "Maria").replace("5", "9")
    got = leaks(spark, [f"The pond froze. The {changed} The end.", item, item.lower(), changed.replace("Maria", "Jim", 1)], items=[(1, item)])
    assert {k: r.share for k, r in got.items() if k[0] < 3} == {(0, 1): 1, (1, 1): 1, (2, 1): 1}
    assert [got[i, 1].reparameterised for i in range(3)] == [True, False, False]


def test_short_sums_match_only_with_their_own_values(spark):
    items = [(1, "What is 5 times 3?"), (2, "Add 5, 4, 3 and 2, 1, 6, 7 now")]
    got = leaks(spark, ["so what is 2 times 2 then", "so what is 5 times 3 then", "add 9, 8, 7 and 6, 5, 4, 3 now", items[1][1]], items)
    assert set(got) == {(1, 1), (3, 2)}


def test_repeated_rows_and_items_count_once(spark):
    docs = spark.createDataFrame([(1, PLAIN, "x"), (1, PLAIN, "x"), (2, "clean text", "x")], SCHEMA)
    items = spark.createDataFrame([(2, PLAIN), (2, PLAIN)], "item_id long, text string")
    assert [r.share for r in find_leaks(docs, items).collect()] == [1.0]
    kept = drop_leaks(docs, items)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [2]


def test_empty_tables(spark):
    assert leaks(spark, ["x"], items=[(1, None)]) == {}
    none = spark.createDataFrame([], SCHEMA)
    assert find_leaks(none, spark.createDataFrame([(1, PLAIN)], "item_id long, text string")).count() == 0


def test_dropping_leaks_writes_no_copy_of_the_texts(spark, monkeypatch):
    written = []
    for module in (corpus, decontamination):
        monkeypatch.setattr(module, "materialize", lambda df, path: written.append(df.columns) or materialize(df, path))
    docs = spark.createDataFrame([(1, PLAIN, "a"), (None, PLAIN, "b"), (2, "nothing to see here", "c"), (2, None, "d")], SCHEMA)
    kept = drop_leaks(docs, spark.createDataFrame([(1, PLAIN)], "item_id long, text string"))
    assert sorted(r.item_id for r in kept.collect()) == ["c", "d"]
    assert written and not any("row" in columns or "text" in columns for columns in written)
