"""The url tree at any depth, against a plain recursive version, and page labels."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from pathcredit.llm import page_labels, urls


def plain_templates(pages: list[tuple[str, bool | None]]) -> dict[str, tuple[str, float]]:
    """Template and bad share per url, built by walking down the tree."""

    def labels(members):
        known = [bad for _, bad in members if bad is not None]
        return len(known), sum(known)

    def differs(child, everyone) -> bool:
        (n, x), (all_n, all_x) = labels(child), labels(everyone)
        n1, n2, x1, x2 = n + 4, all_n - n + 4, x + 1, all_x - x + 1
        share = (x1 + x2) / (n1 + n2)
        return n >= 5 and (x1 / n1 - x2 / n2) ** 2 / (share * (1 - share) * (1 / n1 + 1 / n2)) >= 9

    leaves = defaultdict(list)

    def grow(template, members, level):
        children, merged = defaultdict(list), []
        for m in members:
            if len(m[0]) == level:
                leaves[template].append(m)
            else:
                children[m[0][level]].append(m)
        for segment, child in children.items():
            if differs(child, members):
                grow(f"{template}/{segment}", child, level + 1)
            else:
                merged += child
        if merged:
            grow(f"{template}/*", merged, level + 1)

    hosts = defaultdict(list)
    for url, bad in pages:
        host, *segments = url.split("://")[1].split("/")
        hosts[host].append((tuple(s for s in segments if s), bad))
    for host, members in hosts.items():
        start = {k: list(v) for k, v in leaves.items()}
        leaves.clear()
        grow(host, members, 0)
        leaves.update(start)
    shares = {t: (labels(m)[1] + 1) / (labels(m)[0] + 4) for t, m in leaves.items()}
    return {f"{t.split('/')[0]}/{'/'.join(s)}".rstrip("/"): (t, shares[t]) for t, m in leaves.items() for s, _ in m}


def test_tree_equals_the_plain_version(spark, monkeypatch):
    rng = random.Random(5)
    pages = []
    for i in range(1500):
        segments = [rng.choice("abc") for _ in range(rng.randint(0, 5))]
        bad = rng.random() < (0.9 if segments[2:4] == ["b", "c"] else 0.1)
        slug = [str(i)] if rng.random() < 0.5 else []
        pages.append((f"http://{rng.choice(['x.org', 'x.org', 'y.org'])}/{'/'.join(segments + slug)}", None if rng.random() < 0.1 else bad))
    want = plain_templates(pages)
    assert any(t.split("/")[4:5] == ["c"] for t, _ in want.values())  # a split at the fourth segment
    rows = spark.createDataFrame([(i, u, b, 1) for i, (u, b) in enumerate(pages)], "page_id long, url string, bad boolean, size int")
    for heavy_keys in (1000, 4):  # most keys looked up in the broadcast table, and hardly any
        monkeypatch.setattr(urls, "HEAVY_KEYS", heavy_keys)
        found = urls.filter_urls(rows, [], bad=F.col("bad")).collect()
        assert len(found) == len(pages)
        for r in found:
            template, share = want[(r["host"] + r["path"]).rstrip("/")]
            assert (r["template"], round(r["bad_share"], 9)) == (template, round(share, 9))


def test_pages_that_differ_far_down_get_their_own_verdicts(spark):
    deep = "http://deep.org/a/b/c/d/e"
    pages = [(i, f"{deep}/good/{i}", False) for i in range(60)] + [(100 + i, f"{deep}/poor/{i}", True) for i in range(40)]
    pages += [(200, "http://trap.org/" + "a/" * 900, False), (201, None, None)]
    found = urls.filter_urls(spark.createDataFrame(pages, "page_id long, url string, bad boolean"), [], bad=F.col("bad")).collect()
    assert {r["page_id"] for r in found if r["verdict"] == "block"} == set(range(100, 140))
    assert len(found) == len(pages)


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert urls.filter_urls(none, []).count() == 0
    assert page_labels.label_pages(none).count() == 0


def test_visible_text_and_labels(spark):
    # Made-up pages.
    prose = "the cat sat on a warm mat and then it went out for an early walk by the river with an old friend "
    prose += "while many other people were still at home or on their way to work in that small town near this long road, she had not heard from any of them"
    cases = {
        f"<style>p {{}}</style><p>{prose}</p><script>var a = '</p>###';": ("u", False),
        f"<!-- {prose}": ("u", False),  # shows nothing
        f"<p>{'### ' * 80}</p>": ("u", True),
        f"<P>{prose}</P><br>&nbsp;": ("http://casino.example/x", True),
        None: ("u", False),
        "": ("casinos", False),
        "<" * 50_000: (None, True),
    }
    rows = [(i, url, html, "x") for i, (html, (url, _)) in enumerate(cases.items())]
    found = page_labels.label_pages(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert {r["page_id"]: r["bad"] for r in found} == {i: bad for i, (_, bad) in enumerate(cases.values())}
    one = spark.range(1).select(page_labels.visible_text(F.lit("a<b>b</b>&amp;<!-- x --><div>c</div><script>x")).alias("t")).first()["t"]
    assert one.split() == ["a", "b", "c"]
