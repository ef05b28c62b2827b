"""Page texts: blocks of odd markup exactly, and the learned labels on layouts that are not in the sample."""

import numpy as np
import pytest

from starmart.llm import block_labeller, html_text


def sentence(draw, n):
    return " ".join("".join(draw.choice(list("abcdefghij"), 5)) for _ in range(n))


def made_pages(n):
    """Made-up pages with their articles."""
    draw = np.random.default_rng(4)
    pages, articles = [], []
    for i in range(n):
        blocks = [sentence(draw, draw.integers(1, 40)) for _ in range(draw.integers(1, 9))]
        menu = "".join(f'<li><a href="/{k}">{sentence(draw, 1)}</a></li>' for k in range(5))
        pages.append(f"<html><head><title>{blocks[0]}</title></head><body><nav><ul>{menu}</ul></nav><div class='ad'>{sentence(draw, 9)}</div><article><h1>{blocks[0]}</h1>"
                     + "".join(f"<p>{b}" for b in blocks[1:]) + f"</article><footer>&copy; {i} {sentence(draw, 4)}</footer></body></html>")
        articles.append("\n".join(blocks))
    return pages, articles


def test_blocks_of_odd_markup():
    page = """<!DOCTYPE html><title>no</title><style>p{}</style><script>var t="</p>";</script><p>one &amp; <b>t</b>wo&nbsp;\n three<br>four<p>five<!-- no <p> -->
    <div>six<ul><li>a<li>b<ul><li>c</ul></ul>seven</div><select><option>no</select>eight &lt;p&gt; &am</p><textarea>no"""
    assert html_text.read_blocks(page).texts == ["one & two three four", "five", "six", "a", "b", "c", "seven", "eight <p> &am"]
    assert html_text.read_blocks(None).texts == html_text.read_blocks("<p> <br></p>").texts == []
    assert html_text.read_blocks("<p>cut off <a hre").texts[0].startswith("cut off")


def test_gradients_match_small_changes():
    draw = np.random.default_rng(1)
    lengths = np.array([3, 1, 4])
    sizes = tuple(draw.integers(0, 4, 8) for _ in range(2))
    sequences = block_labeller.Sequences(lengths, tuple(draw.integers(0, 30, s.sum()) for s in sizes), sizes)
    labels = draw.integers(0, 2, 8)
    weights = {k: w.astype(np.float64) for k, w in block_labeller.fresh_weights().items()}

    def loss():
        p = np.clip(block_labeller.Batch(sequences, weights).chances(), 1e-9, 1 - 1e-9)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    grads = block_labeller.Batch(sequences, weights).gradients(labels)
    for name, weight in weights.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), weight.shape)
        before, weight[at] = weight[at], weight[at] + 1e-2
        high = loss()
        weight[at] = before - 1e-2
        slope = (high - loss()) / 2e-2
        weight[at] = before
        assert slope == pytest.approx(grads[name][at], rel=0.05), name


def test_articles_are_found_in_known_and_new_layouts(spark):
    pages, articles = made_pages(260)
    first, second, third, comment = (a.split("\n")[0] for a in articles[:4])
    new = [
        f'<div class="cookie-notice"><p>{comment}</p></div><div class="post-content"><h2>{first}</h2><p>{second}</p><p>{third}</p></div><div id="comments"><p>{comment}</p></div>',
        f'<header><a href="/">Home</a></header><main><p>{first}</p><p>{second}</p><ul><li>{third}</li></ul></main><form class="login"><label>Name</label></form><div id="footer">{comment}</div>',
    ]
    rows = [*((i, p) for i, p in enumerate(pages)), (1000, new[0]), (1001, new[1]), (1002, None), (1003, ""), (1003, ""), (1004, "<nav><a href='/'>Home</a></nav>")]
    table = spark.createDataFrame([(i, f"http://a.org/{i}", p, "x") for i, p in rows], "page_id long, url string, html string, text string")
    found = html_text.extract_text(table).collect()
    assert len(found) == len(rows) and all(r["n_chars"] == len(r["text"]) for r in found)
    text = {r["page_id"]: r["text"] for r in found}
    assert [text[i] for i in range(len(pages))] == articles
    assert text[1000] == text[1001] == f"{first}\n{second}\n{third}"
    assert text[1002] == text[1003] == text[1004] == ""
    assert html_text.extract_text(table.limit(0)).count() == 0
