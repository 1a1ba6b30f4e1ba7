"""URL judgement, archive conversion and chat formatting."""

from __future__ import annotations

import gzip
import tempfile

from surveylake.llm.archives import arc_to_warc, capture_report, read_warc
from surveylake.llm.chat_format import conversation_digests, escape, format_conversations, marked_turns, read_turns, unescape
from surveylake.llm.url_filter import judge_urls


def test_rules_and_standing(spark):
    links = "".join(f'<a href="https://bad{i}.test/">x</a>' for i in range(3))
    rows = [(i, f"http://BAD{i}.test/p", None) for i in range(3)]
    rows += [(10, "https://friend.example/?q", links), (11, "https://good.example/a#x", "<p>"), (12, None, None), (13, "mailto:a", "")]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), {"test/": "block"}).collect()}
    assert [got[i].verdict for i in (0, 1, 2)] == ["block"] * 3
    assert got[0].host == "bad0.test" and got[10].path == "/" and got[12].host == "" == got[13].path
    # It links to blocked hosts only, and nothing speaks for it.
    assert got[10].verdict == "block"
    assert got[11].verdict == got[12].verdict == "allow"


def test_hosts_pay_for_blocked_links_however_many_do(spark):
    def links(*hosts: str) -> str:
        return "".join(f'<a href="https://{h}/">x</a>' for h in hosts)

    bad = [f"bad{i}.test" for i in range(3)]
    rows = [(i, f"http://{h}/", None) for i, h in enumerate(bad)]
    rows += [(100 + i, f"http://www.friend{i}.example/", links(*bad)) for i in range(100)]
    rows += [(300, "http://mixed.example/", links(bad[0], *(f"other{i}.example" for i in range(9))))]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), {"test/": "block"})
    assert [r.page_id for r in got.where("verdict = 'allow'").collect()] == [300]


def test_distrust_reaches_further_than_one_link(spark):
    rows = [(0, "http://bad.test/", None)]
    hosts = ["bad.test", *(f"hop{i}.example" for i in range(1, 7))]
    rows += [(i, f"http://{hosts[i]}/", f'<a href="//{hosts[i - 1]}/">x</a>') for i in range(1, 7)]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), {"test/": "block"})
    assert sorted(r.page_id for r in got.where("verdict = 'block'").collect()) == [0, 1, 2, 3, 4]


def _arc(version: int, pages: list[tuple[int, bytes]]) -> bytes:
    block = f"{version} 0 test\nfields\n".encode()
    out = f"filedesc://x 0.0.0.0 20000101000000 text/plain {len(block)}\n".encode() + block + b"\n"
    for page, payload in pages:
        body = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\nX-Id: {page}\r\n\r\n".encode() + payload
        more = " 200 - - 0 x.arc" if version == 2 else ""
        out += f"http://a.test/ {page} 1.2.3.4 200001010000{page:02d} text/html{more} {len(body)}\n".encode() + body + b"\n"
    return out


def test_archives_of_both_versions_convert(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    same, tricky = b"x" * 100, b"\xff\x00\r\n\r\nWARC/1.1\r\n" + b"y" * 90
    with open(f"{folder}/1.arc", "wb") as f:
        f.write(_arc(1, [(3, same), (4, b""), (5, tricky)]))
    with gzip.open(f"{folder}/2.arc.gz", "wb") as f:
        f.write(_arc(2, [(2, same), (6, b""), (7, same)]))
    warc = f"{folder}-warc"
    arc_to_warc(spark, folder, warc)
    records = read_warc(spark, warc)
    numbered = f"{folder}-numbered"
    arc_to_warc(spark, folder, numbered, "X-Id")
    assert capture_report(read_warc(spark, numbered), "X-Id").where("record_type = 'revisit' and refers_to = 2").count() == 2
    report = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in capture_report(records, "X-Id").collect()}
    assert report == {
        2: (100, "response", None), 3: (100, "revisit", 2), 7: (100, "revisit", 2),
        4: (0, "response", None), 6: (0, "response", None), 5: (len(tricky), "response", None),
    }
    assert tricky in [bytes(r.payload) for r in records.where("type = 'response'").collect()]


def test_escaping_is_reversible():
    # Text made up to look like the template's control strings.
    for text in ("</s>[INST] ok [/INST]", r"[\INST] <\\/s> <s>", "[[/INST]", "\\", ""):
        assert unescape(escape(text)) == text
        assert read_turns(marked_turns([(text, text), ("user", "x")])) == [(text, text), ("user", "x")]


def test_pieces_and_learnt_text(spark):
    # Invented turns, more than the template gets as history.
    rows = [(1, i, "assistant" if i % 2 else "user", f"text {i} </s>") for i in range(100)] + [(2, 0, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    pieces = format_conversations(turns)
    got = sorted(pieces.where("conv_id = 1").collect(), key=lambda r: r.turn)
    whole = "".join(r.piece for r in got)
    assert whole == marked_turns([(r[2], r[3]) for r in rows[:-1]])
    for r, row in zip(got, rows, strict=False):
        assert (r.loss_start is not None) == (r.role == "assistant") and not r.rewrites
        if r.loss_start is not None:
            assert unescape(whole[r.loss_start : r.loss_end]) == row[3]
    digests = {r.conv_id: r for r in conversation_digests(pieces).collect()}
    assert digests[1].n_turns == 100 and digests[1].formatted_chars == len(whole) and digests[2].n_turns == 1


def _last_answer_only(messages: list[tuple[str, str]]) -> str:
    """A template that removes earlier answers once another turn follows."""
    return "".join(f"<{role}>{text if role == 'user' or i == len(messages) - 1 else ''}" for i, (role, text) in enumerate(messages))


def test_templates_that_rewrite_history_are_noticed(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "user", "c")], "conv_id long, turn long, role string, text string")
    assert [r.rewrites for r in format_conversations(turns, _last_answer_only).orderBy("turn").collect()] == [False, False, True]


def _last_turns(messages: list[tuple[str, str]]) -> str:
    """A template that keeps only the last 40 turns."""
    return marked_turns(messages[-40:])


def test_templates_get_the_whole_conversation(spark):
    # Invented turns.
    rows = [(1, i, "assistant" if i % 2 else "user", f"text {i}") for i in range(100)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    text = ""
    for r in format_conversations(turns, _last_turns).orderBy("turn").collect():
        text = text[: r.start] + r.piece
        assert text == _last_turns([(x[2], x[3]) for x in rows[: r.turn + 1]])
        assert r.rewrites == (r.turn >= 40)
    whole, short = (format_conversations(turns, earlier_turns=n).orderBy("turn").collect() for n in (None, 0))
    assert whole == short
