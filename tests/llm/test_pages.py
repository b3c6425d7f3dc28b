"""Block parsing on hand-made pages, and the block labeller on labelled pages it was not trained on."""

from __future__ import annotations

import pytest

from stockyard.llm.pages import BlockLabeller, extract_main_text, labelled_pages, leaf_blocks, read_labels


@pytest.fixture(scope="module")
def labeller():
    return BlockLabeller.train(map(read_labels, labelled_pages()))


def test_blocks():
    page = ("<title>no</title><style>p{}</style><script>var t='</p>';</script><!-- no --><p>a&amp;b <b>bold</b>ly<br>next\n\n"
            "line<p>un<i>closed</i><ul><li><a href='x>y'>link</a><li>two</ul><div/>tail &copy; 5 < 6")
    assert [x.text for x in leaf_blocks(page)] == ["a&b boldly", "next line", "unclosed", "link", "two", "tail © 5 < 6"]
    assert [x.linked for x in leaf_blocks(page)] == [0, 0, 0, 4, 0, 0]
    assert leaf_blocks(None) == leaf_blocks("") == leaf_blocks("<div><p> </p>") == []


def test_held_out_pages(labeller):
    right = count = 0
    for page in labelled_pages(200, seed=99):
        blocks, labels = read_labels(page)
        right += sum(a == b for a, b in zip(labeller.label(blocks, {}), labels))
        count += len(labels)
    assert right / count > 0.98


def test_odd_pages(spark, labeller):
    page = ("<header>Site</header><nav><ul><li><a href='/'>Home</a></ul></nav><article><h1>Head</h1><p>First  part.<br>More."
            "<div class='comments'><p>Nice!</p></div></article><footer>&copy; x</footer>")
    rows = [(1, "u", page), (2, None, None), (None, "v", ""), (4, "w", "<article>" + "<p>word</p>" * 5000)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"), labeller).collect()
    assert {r.page_id: r.text for r in found} == {1: "Head First part. More.", 2: "", None: "", 4: " ".join(["word"] * 5000)}
