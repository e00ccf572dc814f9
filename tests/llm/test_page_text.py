"""Article texts of pages made up for the test, with and without telling elements."""

import numpy as np

from roomledger.llm import page_text
from roomledger.llm.page_text import Labeller, article_texts, blocks, extract, padded, vectors

WORDS = "the lake was calm and people walked along its shore until evening came over town".split()


def sentence(chance):
    return " ".join(chance.choice(WORDS, size=int(chance.integers(8, 40)))).capitalize() + "."


def page(chance, kind):
    text = [sentence(chance) for _ in range(int(chance.integers(2, 9)))]
    inner = "".join(f"<p>{t}</p>\n" for t in text)
    menu = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in chance.choice(WORDS, 5))
    if kind == "plain":
        html = f"<html><head><title>x</title><script>var a='</p>';</script></head><body><nav><ul>{menu}</ul></nav><!-- c --><div class='ad'>Buy now.</div><article>{inner}</article><footer>&copy; us</footer></body></html>"
    else:
        html = (f"<body><div class='menu'><ul>{menu}</ul></div><div class='cookie notice'>We use cookies.</div><div class='post body'>{inner}</div>"
                f"<div class='comments'><p>{sentence(chance)}</p><p>{sentence(chance)}</p></div><div class='sidebar'>More</div><form><p>Sign up</p></form></body>")
    return html, "\n".join(text)


def test_blocks_are_decoded_and_tidy():
    html = "<p>a &amp;\n <b>b</b>&nbsp;c<br>d<p>e<script>if (a<b) '</p>'</script><div>f</div> g"
    assert [b[1] for b in blocks(html)] == ["a & b c d", "e", "f", "g"]
    assert blocks(None) == blocks("") == [] and blocks("<<>< &#x110000; <a") is not None


def test_pages_may_leave_out_the_end_of_their_head():
    head = "<html><head><meta charset=utf-8><title>x</title><link rel=icon href=i><script>var a</script>"
    for body in ("<body><p>a<p>b", "<p>a<p>b", "a<p>b", "<b>a</b><p>b", "</head><body><p>a<p>b", "<noscript><img src=i>c</noscript><body><p>a</p></head>b"):
        assert [text for _, text, _ in blocks(head + body)] == ["a", "b"], body
        assert not any("head" in path for path, _, _ in blocks(head + body))


def test_gradients_agree_with_differences():
    chance = np.random.default_rng(1)
    model = Labeller(chance)
    model.w = {k: v.astype(float) for k, v in model.w.items()}
    x, lengths = padded([chance.normal(size=(n, model.w["fx"].shape[0])) for n in (3, 5)])
    y = (chance.random((2, 5)) > 0.5).astype(float)

    def loss():
        s = model.scores(x, lengths)
        return sum(np.log1p(np.exp(-s[i, t] if y[i, t] else s[i, t])) for i, n in enumerate(lengths) for t in range(n)) / lengths.sum()

    for name, slope in model.gradients(x, y, lengths).items():
        at = tuple(int(chance.integers(n)) for n in slope.shape)
        model.w[name][at] += 1e-2
        high = loss()
        model.w[name][at] -= 2e-2
        assert abs((high - loss()) / 2e-2 - slope[at]) < 1e-3
        model.w[name][at] += 1e-2


def test_articles_of_known_and_unknown_layouts(spark):
    chance = np.random.default_rng(2)
    pages = [page(chance, "plain" if i % 4 else "other") for i in range(240)]
    rows = [(i, "u", html, 0) for i, (html, _) in enumerate(pages)] + [(900, None, None, 0), (901, "", "", 0)]
    found = {r.page_id: r for r in extract(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()}
    assert found[900].text == found[901].text == "" and len(found) == len(rows)
    right = [found[i].text == text for i, (_, text) in enumerate(pages)]
    assert np.mean([r for i, r in enumerate(right) if i % 4]) > 0.97 and np.mean(right[::4]) > 0.8
    assert extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_all_words_of_a_block_count():
    begin = "word " * 2000
    one, other = vectors([(("p",), begin + "x " * 2000, 0), (("p",), begin + "y " * 2000, 0)])
    assert not np.array_equal(one, other)


def test_pages_are_read_alike_alone_and_together(monkeypatch):
    chance = np.random.default_rng(4)
    model = Labeller(chance)
    pages = [[(("div", "p"), f"text {chance.integers(1000)} of a block", 0) for _ in range(size)] for size in (3, 900, 0, 40, 5, 41)]
    together = article_texts(pages, model)
    monkeypatch.setattr(page_text, "READ_AT_ONCE", 50)
    assert article_texts(pages, model) == together and any(together)
