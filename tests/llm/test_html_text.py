import pytest

from claimwise.llm.html_text import extract_text, main_text

STORY = "<p>A first paragraph with quite a few words in it, as stories have.</p><p>Then a second, which goes on for longer still.</p>"
TEXT = "A first paragraph with quite a few words in it, as stories have. Then a second, which goes on for longer still."


@pytest.mark.parametrize("html, text", [
    (None, ""),
    ("", ""),
    ("no  tags &amp; all", "no tags & all"),
    ("<title>T</title><script>var a='</p>'</script><nav><a href=/>Home</a></nav>", ""),
    (f"<nav><a href=/>Home</a></nav><article><h1>Title</h1>{STORY}<aside>Aside</aside></article><footer>End</footer>", "Title " + TEXT),
    (f"<body><div class='site-menu'><a href=/>Home</a></div><div><h1>Title</h1>{STORY}</div><div id=comments><p>{TEXT * 3}</p></div>", "Title " + TEXT),
    (f"<body><div><a href=1>One link</a> <a href=2>Another link</a></div><div>{STORY}</div>", TEXT),
    ("<main><p>b<b>ol</b>d<br>line<p>un<i>closed<p>next</main><form>Name</form>", "bold line unclosed next"),
    ("<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table></article>", "a b c d e"),
    ("<article>" + "<div>" * 20_000 + "deep", "deep"),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_odd_rows(spark, odd_docs):
    got = extract_text(odd_docs, "text", into="score")
    assert set(got.columns) == {"doc_id", "n", "score"} and got.count() == odd_docs.count()
    assert got.where("score IS NULL").count() == 0
    assert extract_text(odd_docs.limit(0), "text", into="main").count() == 0
