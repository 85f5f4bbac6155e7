"""Main text of pages and tool-call linking, on made-up rows."""

from __future__ import annotations

import json
import time

from authwatch.llm import jobs
from authwatch.llm.main_text import extract_main_text, main_text
from authwatch.llm.tool_calls import link_tool_calls

# A made-up page with everything that isn't its article.
PAGE = """<html><head><title>T</title><style>p{}</style><script>var a = "<p>no</p>";</script></head><body>
<header><p>Site name, with a slogan.</p></header><nav><ul><li><a href=/>Home</a><li><a href=/a>About</a></ul></nav>
<div class="cookie-notice"><p>We use cookies, as all do. Accept?</p></div><!-- <p>hidden</p> -->
<div id="main"><h2>A  title</h2><p>First &amp; <b>best</b>
 paragraph, with text.<br><p>Second one; it&#39;s longer, and ends here.<form><input><button>Go</button></form>
<ul><li>an item<li>another</ul><aside>See also this, and that.</aside></div>
<section class="comments"><p>Great read, thanks! I agree, fully.</p></section><footer>&copy; nobody</footer>"""


def test_article_without_the_rest():
    assert main_text(PAGE) == (
        "A title\n\nFirst & best paragraph, with text.\n\nSecond one; it's longer, and ends here.\n\nan item\n\nanother"
    )
    assert main_text("") == main_text("<nav>x</nav>") == ""
    assert main_text("plain text &lt; markup") == "plain text < markup"


def test_link_lists_without_a_label_are_left_out():
    links = "".join(f"<div><a href=/{i}>Link {i}</a></div>" for i in range(20))
    story = "".join(f"<p>Sentence {i}, which has some length, ends here. Another one follows it.</p>" for i in range(8))
    assert main_text(f"<body><div class=x1>{links}</div><div class=x2>{story}</div></body>").count("\n\n") == 7


STORY = "".join(f"<p>Sentence {i}, which has some length, ends here. Another one follows it.</p>" for i in range(8))
LINKS = "<ul>" + "".join(f"<li><a href=/{i}>Link {i}</a></li>" for i in range(9)) + "</ul>"


def test_title_and_lead_around_a_nested_body_stay():
    for tag in ("article", "main", "div"):
        lead = "Lead" if tag != "div" else "The lead has some length too, and says what follows. It ends here."
        text = main_text(f"<body><div>{LINKS}</div><{tag}><h1>Title</h1><p>{lead}</p><div>{STORY}</div></{tag}></body>")
        assert text.startswith(f"Title\n\n{lead}\n\nSentence 0") and text.count("\n\n") == 9 and "Link" not in text


def test_labelled_wrappers_and_forms_around_the_page_are_read():
    story = main_text(f"<div>{STORY}</div>")
    remarks = "<div class=comments><article>" + "<p>I agree, fully. Great read, thanks, all of you!</p>" * 30 + "</article></div>"
    for start, end in (("<form action=/>", "</form>"), ("<div class='content has-sidebar'>", "</div>")):
        assert main_text(f"<body>{start}{LINKS}<div>{STORY}</div><div class=sidebar><p>See this, too.</p></div>{end}</body>") == story
        page = f"<body>{start}<div><h1>Title</h1>{STORY}</div>{remarks}{end}</body>"
        assert main_text(page) == f"Title\n\n{story}"
    assert main_text("<div class=ad>Buy this, now, and that.</div><article><h1>T</h1><p>Short.</p></article>") == "T\n\nShort."
    assert main_text(f"<article>{STORY}</article><div class=related><article><p>A teaser, short.</p></article></div>") == story


def test_page_rows(spark):
    rows = [(1, "u", PAGE, 5), (1, "u", PAGE, 5), (2, None, None, 6), (None, "v", "<p>é</p>", 7)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    assert sorted((r["page_id"] or 0, r["url"], r["n_chars"]) for r in got if r["url"]) == [(0, "v", 1)] + [(1, "u", len(main_text(PAGE)))] * 2
    assert [(r["text"], r["n_chars"]) for r in got if r["page_id"] == 2] == [("", 0)]


def test_labelled_text_and_titles_of_an_article_stay():
    # Made-up page.
    text = "The firm sold more, year by year, than all others; its share grew. " * 4
    page = f"""<body><header><h2>Site</h2></header><main><header><p>Sign in, or register.</p></header><article><header><h1>Growth</h1></header>
        <p>{text}</p><p class="market-share">{text}</p><p class="share">Tell a friend!</p><p>{text}</p></article></main></body>"""
    assert main_text(page).split("\n\n") == ["Growth", *[text.strip()] * 3]


def test_very_deep_pages_take_little_time():
    page = "<html><body>" + "".join(f"<div>Unclosed element {i}, with some text. " for i in range(8000))
    start = time.process_time()
    found = main_text(page)
    assert time.process_time() - start < 5
    assert found.count("Unclosed") == 8000


TOOLS = {"add": {"properties": {"x": {"type": "integer"}, "y": {"type": "number"}}, "required": ["x", "y"]}}


def call(call_id, name="add", **arguments):
    return {"id": call_id, "name": name, "arguments": arguments}


def test_tool_calls(spark):
    # Made-up chat turns.
    said = lambda *calls: json.dumps({"tool_calls": calls})
    answer = lambda call_id, content: json.dumps({"tool_call_id": call_id, "content": content})
    rows = [
        (1, 0, "user", "add things"), (1, 1, "assistant", said(call("b", x="${a}", y=1.5), call("a", y=2, x=1))),
        (1, 2, "tool", answer("a", "3")), (1, 3, "tool", answer("b", "4.5")), (1, 4, "assistant", said(call("c", x="${b}", y=1))),
        (1, 5, "assistant", said(call("a", x=9, y=9))), (1, 6, "assistant", said(call("d", x="${e}", y=1), call("e", x="${d}", y=1))),
        (2, 1, "assistant", said(call("a", x="one", z=1), call("f", "other"))), (2, 2, "tool", answer("zz", "lost")),
        (3, 1, "assistant", None), (None, 1, "assistant", "no json {"), (3, 2, "tool", "{}"),
    ]
    messages = spark.createDataFrame([(*r, "x") for r in [*rows, rows[1]]], "conv_id long, turn long, role string, text string, level string")
    linked = link_tool_calls(messages, TOOLS).collect()
    again = [r for r in linked if (r["conv_id"], r["call_id"], r["turn"]) == (1, "a", 5)]
    assert [(r["status"], r["level"]) for r in again] == [("unanswered", 0)]
    got = {(r["conv_id"], r["call_id"]): r for r in linked if r not in again}
    assert len(got) == len(linked) - 1
    assert {k: (r["status"], r["level"]) for k, r in got.items()} == {
        (1, "a"): ("ok", 0), (1, "b"): ("ok", 1), (1, "c"): ("unanswered", 2), (1, "d"): ("cyclic", None), (1, "e"): ("cyclic", None),
        (2, "a"): ("invalid", 0), (2, "f"): ("invalid", 0), (2, "zz"): ("orphan", None),
    }
    assert got[1, "a"]["record"] == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"3"}'
    assert sorted(got[2, "a"]["problems"]) == ["x is not of type integer", "y is missing", "z is unknown"]
    assert got[2, "f"]["problems"] == ["unknown tool"]
    assert link_tool_calls(messages.limit(0), TOOLS).collect() == []


def test_identifiers_that_start_again_and_missing_ones(spark):
    # Made-up chat turns; each one numbers its calls from zero.
    said = lambda *calls: json.dumps({"tool_calls": calls})
    answer = lambda call_id, content: json.dumps({"tool_call_id": call_id, "content": content})
    rows = [
        (1, 1, "assistant", said(call("c0", x=1, y=1), call("c1", x=1, y=2))), (1, 2, "tool", answer("c1", "3")),
        (1, 3, "assistant", said(call("c0", x="${c0}", y=2))), (1, 4, "tool", answer("c0", "4")), (1, 5, "tool", answer("c0", "5")),
        (1, 6, "assistant", said(call("c1", x="${c0}", y=3), call(None, x=1, y=1))), (1, 7, "tool", answer("c1", "7")),
        (1, 8, "assistant", said(call("p", x=1, y=1), call("p", x=2, y=2))), (1, 9, "tool", answer("p", "2")), (1, 10, "tool", answer("p", "4")),
        (1, None, "assistant", said(call("n", x=1, y=1))), (1, 11, "tool", json.dumps({"content": "whose?"})),
    ]
    got = link_tool_calls(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), TOOLS).collect()
    found = {(r["call_id"], r["turn"], r["place"]): (r["status"], r["level"], json.loads(r["record"]).get("result")) for r in got}
    assert len(found) == len(got)
    assert found == {
        ("c0", 1, 0): ("unanswered", 0, None), ("c1", 1, 1): ("ok", 0, "3"), ("c0", 3, 0): ("ok", 1, "4"), ("c0", 5, None): ("orphan", None, "5"),
        ("c1", 6, 0): ("ok", 2, "7"), (None, 6, 1): ("unidentified", 0, None), ("p", 8, 0): ("ok", 0, "2"), ("p", 8, 1): ("ok", 0, "4"),
        ("n", None, 0): ("unanswered", 0, None), (None, 11, None): ("unidentified", None, "whose?"),
    }


def linked_by_hand(messages):
    """``(conv_id, call_id, turn, place) -> (status, level, result)``, one conversation and call at a time."""
    calls, results, found = {}, {}, {}
    for m in messages:
        for place, c in enumerate(m["tool_calls"] or []) if m["role"] == "assistant" else ():
            calls.setdefault((m["conv_id"], c["call_id"]), {})[m["turn"], place] = c
        if m["role"] == "tool":
            results.setdefault((m["conv_id"], m["call_id"]), set()).add((m["turn"], m["text"] or ""))

    def parsed(call):
        try:
            read = json.loads(call["arguments"] or "")
            return read if isinstance(read, dict) else None
        except ValueError:
            return None

    def used(conv, call_id, at):
        """Where the call whose result this one uses stands."""
        needed = (parsed(calls[conv, call_id][at]) or {}).get("from_call")
        uses = sorted(calls.get((conv, needed), ())) if needed is not None else []
        before = [u for u in uses if (u < at if needed == call_id else u[0] <= at[0])]
        return (conv, needed, (before or uses)[-1 if before else 0]) if uses else None

    def level(key, seen=()):
        if key in seen:
            return None
        needed = used(*key)
        below = level(needed, (*seen, key)) if needed else -1
        return None if below is None else below + 1

    for (conv, call_id), uses in calls.items():
        open_ = dict.fromkeys(uses)
        turns = sorted({u[0] for u in uses})
        answers = results.pop((conv, call_id), ()) if call_id is not None else ()
        for turn, text in sorted(answers, key=lambda r: (r[0] < turns[0], r)):
            latest = max([t for t in turns if t <= turn], default=turns[0])
            free = [u for u in sorted(open_) if u[0] == latest and open_[u] is None]
            if free:
                open_[free[0]] = text
            else:
                found[conv, call_id, turn, None] = ("orphan", None, text)
        for at, result in open_.items():
            asked = parsed(uses[at])
            name = (uses[at]["name"] or "").strip().lower()
            right = name in jobs.DESK_TOOLS and asked and ({"ip", "user"} <= asked.keys() or "from_call" in asked)
            depth = level((conv, call_id, at)) if call_id is not None else 0
            status = "unidentified" if call_id is None else "cyclic" if depth is None else "invalid" if not right else None
            found[conv, call_id, *at] = (status or ("ok" if result is not None else "unanswered"), depth, result or "")
    for (conv, call_id), rest in results.items():
        for turn, text in rest:
            found[conv, call_id, turn, None] = ("unidentified" if call_id is None else "orphan", None, text)
    return found


def test_help_desk_calls_equal_those_linked_one_by_one(spark, data_root):
    folder = data_root / "sf0.01"
    messages = spark.read.parquet(f"{folder}/tool_conversations.parquet").collect()
    got = {}
    for r in jobs.linked_tool_calls(spark, str(folder)).collect():
        key = (r["conv_id"], r["call_id"], r["turn"], r["place"])
        assert key not in got
        got[key] = (r["status"], r["level"], json.loads(r["record"]).get("result") or "")
    assert got == linked_by_hand(messages)
    assert {status for status, _, _ in got.values()} >= {"ok", "invalid", "unanswered", "orphan", "unidentified"}
