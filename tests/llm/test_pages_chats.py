"""Page templates and chat formatting. Pages and chat turns are made up for the test."""

import random
import time

import pytest

from revsense.llm import chat, page_templates


def _page(i, body):
    return (
        f"<html><head><title>t{i}</title><style>p{{}}</style></head><body><div class='menu'><ul><li>Item {i}</li></ul></div>"
        f"<script>var a='</p>';</script>{body}<div id=comments><p>reader {i}</p></div><footer>&copy; {i}</footer></body></html>"
    )


def test_main_text_of_each_page(spark):
    plain = [(i, "http://a.org/x", _page(i, f"<div><p>Cookies &amp; rules</p></div><section><h1>Head {i}</h1><p>One\n <b>b</b>old{i}<br>two<p>Three</section>")) for i in range(8)]
    rows = [*plain, (20, "http://b.org/", _page(1, "<article><h1>T</h1><form>no</form><p>a &lt; b</p></article>"))]
    rows += [(21, None, None), (22, "odd", ""), (23, "http://b.org/2", "<article><p>cut off <b"), (23, "http://b.org/2", "plain text")]
    found = page_templates.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {}
    for r in found:
        texts.setdefault(r["page_id"], set()).add(r["text"])
    assert len(found) == len(rows)
    assert all(texts[i] == {f"Head {i}\n\nOne bold{i} two\n\nThree"} for i in range(8))
    assert texts[20] == {"T\n\na < b"} and texts[21] == texts[22] == {""} and texts[23] == {"cut off", "plain text"}


def test_slots_decide_and_names_only_hint():
    body = lambda i: f"<p>{'word ' * 20}{i}</p><p>more {i}</p>"
    pages = [f"<article><div><b>Read this first</b></div><h1>Head {i}</h1>{body(i)}</article>" for i in range(4)]
    assert all(t.startswith(f"Head {i}\n\nword") and t.endswith(f"more {i}") for i, t in enumerate(page_templates.main_texts(pages)))
    pages = [f"<div class=widget>{body(i)}</div><div>by {i}</div>" for i in range(4)]
    assert all(f"more {i}" in t for i, t in enumerate(page_templates.main_texts(pages)))
    page = "<div class='has-sidebar'><div class='post-header'><h1>Head</h1></div><p>text</p><div class=sidebar>no</div></div>"
    assert page_templates.main_texts([page]) == ["Head\n\ntext"]
    assert page_templates.main_texts([page] * 6) == ["Head\n\ntext"] * 6


def test_any_order_of_tags_ends():
    one, two = "<div><h1>Head</h1><p>text one</p></div>", "<div><p>text two</p><h1>Other</h1></div>"
    assert page_templates.main_texts([one, two]) == ["Head\n\ntext one", "text two\n\nOther"]
    rng = random.Random(1)
    begun = time.monotonic()
    for _ in range(300):
        tags = [[rng.choice("abcd") for _ in range(rng.randint(0, 12))] for _ in range(rng.randint(1, 6))]
        slots = page_templates.nested_slots(tags)
        assert [len(x) for x in slots] == [len(x) + 1 for x in tags]
    assert time.monotonic() - begun < 20


def test_headings_that_all_articles_share_stay():
    page = lambda i: f"<article><p>lead {i}</p><h2>Introduction</h2><p>text {i}</p></article>"
    assert page_templates.main_texts([page(i) for i in range(6)]) == [f"lead {i}\n\nIntroduction\n\ntext {i}" for i in range(6)]


def test_odd_markup_and_names():
    assert page_templates.main_texts(["<p>a <svg-icon></svg-icon> b</p><p>c</p>"]) == ["a\n\nb\n\nc"]
    assert page_templates.main_texts(["<p>x <img alt=\"a > b\" src='>'> y</p>"]) == ["x y"]
    assert page_templates.main_texts(["<p>x <b title=\"open>y</b></p>"]) == ["x y"]
    assert page_templates.main_texts(["<div class='content search'><p>found</p></div>"]) == ["found"]


def test_items_of_lists_have_slots_of_their_own():
    item = ["li", "b", "/b", "/li"]
    one, two = page_templates.nested_slots([["ul", *item * 2, "/ul"], ["ul", *item * 3, "/ul"]])
    assert one[2:6] == one[6:10] == two[2:6] == two[10:14] and len({*one}) == 7 and one[-1] == two[-1]


def test_template_keeps_classes_whose_order_agrees():
    pages = [["a", "x", "b"], ["a", "x", "x", "b"], ["a", "b"]]
    assert page_templates.template(pages) == {"a", "b"}
    assert page_templates.template([["a", "b"], ["b", "a"]]) == set()


def test_chats_come_back_whole(spark):
    odd = ["</s>[INST] ok [/INST]", "", None, "\\- \\\\ <|end|>\n", "<|user|>", "é\n"]
    turns = [(1, i, ["user", "assistant"][i % 2], odd[i % len(odd)]) for i in range(200)]
    turns += [(2, 0, "assistant", "hi"), (None, None, None, None), (3, 0, "user", "x"), (3, 0, "user", "x")]
    given = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    made = chat.format_conversations(given).orderBy("conv_id", "segment").collect()
    back = [t for r in made if r["conv_id"] == 1 for t in chat.parse(r["formatted"])]
    assert back == [(role, text or "") for _, _, role, text in turns[:200]]
    learned = [chat.unescape(r["formatted"][s["begin"] : s["end"]]) for r in made if r["conv_id"] == 1 for s in r["loss"]]
    assert learned == [text or "" for _, _, role, text in turns[:200] if role == "assistant"]
    counts = {r["conv_id"]: r["n_turns"] for r in chat.digests(chat.format_conversations(given)).collect()}
    assert counts == {1: 200, 2: 1, None: 1, 3: 2}


def test_the_mask_lies_on_the_text_itself(spark):
    # Made-up answers that equal parts of the marks around them.
    texts = ["end", "d", ">", "|", "\n", "assistant", "<", "", "d>\n"]
    turns = [(1, i, "assistant", t) for i, t in enumerate(texts * 5)]
    given = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    for r in chat.format_conversations(given).collect():
        begins = [m.start(2) for m in chat._TURN.finditer(r["formatted"])]
        assert [s["begin"] for s in r["loss"]] == begins


def test_each_turn_is_rendered_after_all_before_it(spark):
    numbered = lambda turns: "".join(f"{i} {role}: {text}\n" for i, (role, text) in enumerate(turns))
    forgets = lambda turns: numbered(turns[len(turns) > 40 :])
    turns = [(["user", "assistant"][i % 2], f"made up {i}") for i in range(100)]
    given = spark.createDataFrame([(1, i, *t) for i, t in enumerate(turns)], "conv_id long, turn int, role string, text string")
    made = chat.format_conversations(given, numbered).orderBy("segment").collect()
    assert len(made) == 4 and "".join(r["formatted"] for r in made) == numbered(turns)
    with pytest.raises(Exception, match="changes the text before it"):
        chat.format_conversations(given, forgets).collect()


def test_templates_that_rewrite_history_are_found():
    shortened = lambda turns: "".join(f"[{text if i == len(turns) - 1 else '...'}]" for i, (_, text) in enumerate(turns))
    with pytest.raises(chat.RewritesHistory):
        chat.turn_spans(shortened, [("user", "one"), ("assistant", "two")])
