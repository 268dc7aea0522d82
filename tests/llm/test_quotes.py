from sparkeda.llm import quotes


def test_links_and_order(spark):
    # A mail thread made up for the test.
    rows = [
        (1, "a", 1, "Shall we meet?\n\nI can do Monday."),
        (2, "a", 2, "> Shall we meet?\n> \n> I can do Monday.\nYes."),
        (3, "a", 3, "> > I can  do MONDAY.\n> Yes.\nGreat,\nsee you."),
        (4, "a", 3, "> I can do Monday.\nI can't."),
        (5, "b", 9, "> Yes.\nAnother mailbox."),
        (6, "a", 0, "> Yes.\nSent before what it quotes."),
        (7, "a", 9, None), (8, None, None, ""), (None, "a", 1, "no key"), (2, "a", 5, "repeats a key"),
        (9, "a", 10, ">" * 3000 + " deep\n" + "> line\n" * 20000 + "own"),
    ]
    found = quotes.link_conversations(spark.createDataFrame([(*r, "x") for r in rows], "message_id long, mailbox string, sent long, text string, depth string"))
    got = {r.message_id: (r.conversation, r.position, r.parent_id, r.depth, r.text) for r in found.collect()}
    assert got == {
        1: (1, 1, None, 0, "Shall we meet?\n\nI can do Monday."), 2: (1, 2, 1, 1, "Yes."), 3: (1, 3, 2, 2, "Great,\nsee you."), 4: (1, 4, 1, 1, "I can't."),
        5: (5, 1, None, 0, "Another mailbox."), 6: (6, 1, None, 0, "Sent before what it quotes."), 7: (7, 1, None, 0, ""), 8: (8, 1, None, 0, ""), 9: (9, 1, None, 0, "own"),
    }


def test_long_chain_and_empty_table(spark):
    rows = [(i, "a", i, (f"> note {i - 1}\n" if i else "") + f"note {i}") for i in range(300)]
    table = spark.createDataFrame(rows, "message_id long, mailbox string, sent long, text string")
    found = quotes.link_conversations(table).toPandas().set_index("message_id")
    assert set(found.conversation) == {0} and (found.depth == found.index).all() and (found.position == found.index + 1).all()
    assert quotes.link_conversations(table.limit(0)).count() == 0
