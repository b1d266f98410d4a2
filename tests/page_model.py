"""A brute-force reading of crawled pages, used only to test the Spark extractors.

It builds a real element tree with the standard library's HTML parser and
walks it in plain Python: tables, their sibling headings, rows, cells, text
nodes and attributes.  It shares no code with the library, so a mistake in
the library's pattern-based reading shows up as a difference.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID = {"br", "img", "meta", "link", "hr", "input", "area", "base", "col", "source", "wbr"}
EM_DASH = "—"
OUTER = " \t\r\n"


class Element:
    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = dict(attrs)
        self.parent = parent
        self.children = []

    def elements(self):
        return [c for c in self.children if isinstance(c, Element)]

    def iter(self):
        for c in self.children:
            if isinstance(c, Element):
                yield c
                yield from c.iter()

    def texts(self):
        out = []
        for c in self.children:
            if isinstance(c, str):
                out.append(c)
            elif c.tag not in ("script", "style"):
                out.extend(c.texts())
        return out

    def text(self):
        return "".join(self.texts()).strip(OUTER)

    def first(self, tag):
        for e in self.iter():
            if e.tag == tag:
                return e
        return None


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#root", [], None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        e = Element(tag, attrs, self.cur)
        self.cur.children.append(e)
        if tag not in VOID:
            self.cur = e

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(Element(tag, attrs, self.cur))

    def handle_endtag(self, tag):
        node = self.cur
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.cur = node.parent

    def handle_data(self, data):
        if not data:
            return
        kids = self.cur.children
        if kids and isinstance(kids[-1], str):
            kids[-1] += data
        else:
            kids.append(data)


def parse(html: str) -> Element:
    b = _Builder()
    b.feed(html)
    b.close()
    return b.root


def tables(root):
    return [e for e in root.iter() if e.tag == "table"]


def table_after(root, heading):
    doc = list(root.iter())
    order = {id(e): i for i, e in enumerate(doc)}
    found = []
    for h in doc:
        if h.tag == "h2" and h.text() == heading:
            sibs = h.parent.elements()
            for s in sibs[sibs.index(h) + 1 :]:
                if s.tag == "table":
                    found.append(s)
                    break
    return min(found, key=lambda t: order[id(t)]) if found else None


def rows(table):
    out = []

    def walk(e):
        for c in e.elements():
            if c.tag == "tr":
                out.append(c)
            elif c.tag in ("thead", "tbody", "tfoot"):
                walk(c)

    walk(table)
    return out


def cells(tr):
    return [c for c in tr.elements() if c.tag in ("td", "th")]


def is_header(tr):
    cs = cells(tr)
    return bool(cs) and all(c.tag == "th" for c in cs)


def body_rows(table):
    return [r for r in rows(table) if not is_header(r)]


def cell(tr, n):
    cs = cells(tr)
    return cs[n - 1] if len(cs) >= n else None


def text(tr, n):
    c = cell(tr, n)
    return None if c is None else c.text()


def first_href(tr, n):
    c = cell(tr, n)
    a = None if c is None else c.first("a")
    return None if a is None else a.attrs.get("href")


def to_int(s, bits=32):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def last_segment(s):
    if s is None:
        return None
    m = re.search(r"[^/]+$", s)
    return m.group(0) if m else None


def gender(event):
    if event is None:
        return None
    return event.rsplit(",", 1)[-1].strip(OUTER)


def icon(c):
    span = None if c is None else c.first("span")
    if span is None:
        return None
    cls = span.attrs.get("class") or ""
    m = re.search(r"[^-]+$", cls)
    return bool(m) and m.group(0) == "ok"


LINEAGE = {"URS": "RUS", "EUN": "RUS", "ROC": "RUS", "SAA": "GER", "GDR": "GER",
           "FRG": "GER", "BOH": "CZE", "TCH": "CZE", "ANZ": "AUS"}


def latest_pages(pages):
    """pages: iterable of (page_id, url, fetched_at, status, html) -> {url: (page_id, html)}."""
    best = {}
    for pid, url, at, status, html in pages:
        if status == 200 and html is not None:
            if url not in best or (at, pid) > best[url][0]:
                best[url] = ((at, pid), pid, html)
    return {u: (v[1], v[2]) for u, v in best.items()}


def extract_all(latest):
    """Every extractor's rows from {url: (page_id, html)}, as lists of tuples."""
    out = {k: [] for k in ["disciplines", "countries", "editions", "edition_disciplines",
                           "medal_summary", "events", "discipline_summary", "event_medals", "facts"]}
    for url, (_, html) in latest.items():
        root = parse(html)
        m_ed = re.fullmatch(r"/editions/([0-9]+)", url)
        m_ds = re.fullmatch(r"/editions/([0-9]+)/sports/([^/]+)", url)
        if url == "/sports":
            ts = tables(root)
            for r in body_rows(ts[0]) if ts else []:
                href = first_href(r, 3)
                sid = None if href is None else (
                    re.fullmatch(r"/sport_groups/([A-Z0-9]+)", href).group(1)
                    if re.fullmatch(r"/sport_groups/([A-Z0-9]+)", href) else href)
                out["disciplines"].append((text(r, 1), text(r, 2), text(r, 3), text(r, 4), icon(cell(r, 5)), sid))
        elif url == "/countries":
            ts = tables(root)
            for r in body_rows(ts[0]) if ts else []:
                cid = text(r, 1)
                out["countries"].append((cid, text(r, 2), icon(cell(r, 3)), LINEAGE.get(cid, cid)))
        elif url.startswith("/editions?page="):
            sibs = [t for t in tables(root)]
            for season, t in zip(["Summer", "Winter"], sibs[:2]):
                for r in body_rows(t):
                    comp = text(r, 5)
                    if comp is None or comp == EM_DASH:
                        continue
                    href = first_href(r, 1)
                    eid = int(href[len("/editions/"):]) if href and re.fullmatch(r"/editions/[0-9]+", href) else None
                    c4 = cell(r, 4)
                    img = None if c4 is None else c4.first("img")
                    src = None if img is None else img.attrs.get("src")
                    host = None if src is None else (
                        re.fullmatch(r"/images/flags/([A-Z]+)\.png", src).group(1)
                        if re.fullmatch(r"/images/flags/([A-Z]+)\.png", src) else src)
                    out["editions"].append((eid, to_int(text(r, 2)), season, text(r, 3), host, comp, text(r, 6)))
        elif m_ed:
            eid = int(m_ed.group(1))
            facts = table_after(root, "Facts")
            notes = {}
            for r in body_rows(facts) if facts is not None else []:
                label = text(r, 1)
                if label in ("Participants", "Medal events") and label not in notes:
                    c = cell(r, 2)
                    notes[label] = None if c is None else "".join(c.texts()).replace("\n", " ").strip(OUTER)
            out["facts"].append((url, notes.get("Participants"), notes.get("Medal events")))
            md = table_after(root, "Medal Disciplines")
            if md is not None:
                for r in rows(md):
                    for c in cells(r):
                        if c.tag == "td":
                            for a in c.iter():
                                if a.tag == "a":
                                    out["edition_disciplines"].append((eid, last_segment(a.attrs.get("href"))))
            mt = table_after(root, "Medal table")
            for r in body_rows(mt) if mt is not None else []:
                out["medal_summary"].append((eid, text(r, 2), *[to_int(text(r, k)) for k in (3, 4, 5, 6)]))
        elif m_ds:
            eid, did = int(m_ds.group(1)), m_ds.group(2)
            ev = table_after(root, "Events")
            if ev is not None:
                for r in body_rows(ev)[:-1]:
                    name = text(r, 1)
                    out["events"].append((eid, did, to_int(last_segment(first_href(r, 1)), 64), name, text(r, 2), gender(name)))
            mt = table_after(root, "Medal table")
            for r in body_rows(mt) if mt is not None else []:
                out["discipline_summary"].append((eid, did, text(r, 1), text(r, 2), *[to_int(text(r, k)) for k in (3, 4, 5, 6)]))
            md = table_after(root, "Medals")
            for r in body_rows(md) if md is not None else []:
                c1 = cell(r, 1)
                a = None if c1 is None else c1.first("a")
                event = None if a is None else a.text()
                rid = None if a is None else to_int(last_segment(a.attrs.get("href")), 64)
                for k, medal in enumerate(["Gold", "Silver", "Bronze"]):
                    nc, cc = cell(r, 2 + 2 * k), cell(r, 3 + 2 * k)
                    names = [] if nc is None else nc.texts()
                    codes = [] if cc is None else cc.texts()
                    for i, name in enumerate(names):
                        code = codes[i % len(codes)] if codes else None
                        if name == EM_DASH:
                            out["event_medals"].append((eid, did, rid, event, medal, None, None, gender(event)))
                        else:
                            out["event_medals"].append((eid, did, rid, event, medal, name, code, gender(event)))
    return out
