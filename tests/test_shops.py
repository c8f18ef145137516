"""Shop pipelines on small made-up pages and documents, checked against the shop rules."""

from __future__ import annotations

import pytest

import shops as S
from shelfwise.plans.catalogue import shop_fields, shop_tables

RUN = "2026-11-30"
DK = "https://dk.test.example"
DE = "https://de.test.example"
UK = "https://uk.test.example"


def build(spark, profile, responses, requests=None):
    resp = S.responses(spark, responses)
    req = S.requests(spark, requests or [(r[1], r[2], r[3], "GET", r[4], None, None, 0, None) for r in responses])
    fields = shop_fields(resp, req, S.profiles(spark), profile).cache()
    return shop_tables(fields, RUN)


def by_seq(df, cols):
    return {r["seq"]: tuple(r[c] for c in cols) for r in df.collect()}


# ---- dk ----------------------------------------------------------------------------------


@pytest.fixture(scope="module")
def dk(spark):
    spec = ("Specifikationer", "<table><tr><td>Indhold</td><td>1,5 ml</td></tr><tr><td>Mærke</td><td>Bäbä</td></tr></table>")
    ingr = ("Ingredienser", '<div class="ProductAccordionItem__ContentContainer-sc-5v"><p> Aqua, Glycerin. </p><p></p>'
            "<p>OBS: kun til udvortes brug</p></div>")
    pages = [
        # plain page: price with thousands dot and decimal comma, size from the spec table
        (1, 11, S.dk_page(brand=" Bäbä ", title=[" Beroligende ", " ", "Bodylotion"], current="1.299,95 kr.",
                          rating="4,5", based_on="Baseret på 1.234 anmeldelser",
                          crumbs=["Hud pleje", "Ansigt"], tags=["Vegansk", "Nyhed"], sections=[spec, ingr])),
        # on sale and sold out, no brand element, size from the name
        (2, 12, S.dk_page(title=["Serum 30 ml"], before="200,00 kr.", current="150,00 kr.", action="Udsolgt")),
        # no action text: rejected
        (3, 13, S.dk_page(brand="X", title=["Y"], current="10,00 kr.", action=None)),
        # a 'before' price without a current price: rejected
        (4, 14, S.dk_page(brand="X", title=["Y"], before="10,00 kr.")),
        # a tag without text: rejected
        (5, 15, S.dk_page(brand="X", title=["Y"], current="5 kr.", tags=["A", ""])),
        # invalid UTF-8: no row
        (6, 16, b"\xff\xfe<html>"),
        # same url as page 1 behind a BOM, larger name: the list keeps page 1
        (7, 17, "﻿" + S.dk_page(brand="Bäbä", title=["Zeta"], current="9 kr.")),
    ]
    rows = []
    for seq, rid, html in pages:
        url = f"{DK}/hud/bodylotion-1" if seq in (1, 7) else f"{DK}/p/{seq}"
        rows.append((seq, rid, "dk", "product", url, 200, html))
    rows.append((8, 18, "dk", "product", f"{DK}/p/8", 404, None))
    return build(spark, "dk", rows)


def test_dk_fields(dk):
    d = by_seq(dk.details, ["brand_name", "product_name", "price", "sale", "sale_price", "sold_out", "product_size",
                            "num_reviews", "star_rating", "product_category", "tags", "full_ingredients", "scrape_date"])
    assert set(d) == {1, 2, 7}
    assert d[1] == ("Bäbä", "Bäbä Beroligende Bodylotion", "1299.95", "N", "N/A", "N", "1.5 ml", "1", "4,5",
                    "Hudpleje > Ansigt", "Vegansk, Nyhed", "Aqua, Glycerin. ", RUN)
    assert d[2][:8] == ("N/A", "Serum 30 ml", "200.00", "Y", "150.00", "Y", "30 ml", "N/A")


def test_dk_rejects_keep_reasons(dk):
    rejected = {r["seq"]: r["reason"] for r in dk.rejects.collect()}
    assert set(rejected) == {3, 4, 5, 6}
    assert all(rejected.values())


def test_dk_list_keeps_smallest_name_per_url(dk):
    rows = {r["product_url"]: r["product_name"] for r in dk.listing.collect()}
    assert rows[f"{DK}/hud/bodylotion-1"] == "Bäbä Beroligende Bodylotion"
    assert len(rows) == 2


# ---- uk ----------------------------------------------------------------------------------


def uk_doc(**over):
    doc = {
        "url": "/skin/night-cream/p/1000",
        "name": "Night Cream 50ml",
        "shortDescription": "Rich cream",
        "contentUnitPrice": "£2.00 per 100ml",
        "categoryNameHierarchy": "Skin/Face/Night Cream",
        "price": {"formattedValue": "£5.00"},
        "productInformation": {"entry": [
            {"key": "ingredients", "value": "<p>Aqua, Glycerin</p>"},
            {"key": "height", "value": "10cm"},
        ]},
        "baseOptions": [{"selected": {"stock": {"stockLevel": 3}, "variantOptionQualifiers": [{"name": "Size", "value": "50ML"}]}}],
        "bazaarVoiceReviewSummary": {"numberOfReviews": 7, "averageRating": 4.35},
    }
    for k, v in over.items():
        if v is None:
            doc.pop(k)
        else:
            doc[k] = v
    return doc


@pytest.fixture(scope="module")
def uk(spark):
    docs = [
        (1, uk_doc()),
        (2, uk_doc(url="/a/p/b/p/2000", name="Lip Tint", price={"formattedValue": "£2.50", "formattedOldValue": "£3.00"},
                   bazaarVoiceReviewSummary={"numberOfReviews": 0, "averageRating": 0})),
        (3, uk_doc(name=None)),
        (4, '{"url": "/x/p/1", "name": "Trunc'),
        (5, uk_doc(baseOptions=[{"selected": {"stock": {"stockLevel": 0}}}])),
    ]
    rows = [(seq, 100 + seq, "uk", "product", f"{UK}/api/v2/products/{seq}", 200, d) for seq, d in docs]
    ctx = (" Acme Labs ", None, None, None, False)
    reqs = [(100 + seq, "uk", "product", "GET", f"{UK}/api/v2/products/{seq}", None, None, 0, ctx) for seq, _ in docs]
    return build(spark, "uk", rows, reqs)


def test_uk_fields(uk):
    d = by_seq(uk.details, ["brand_name", "product_name", "product_url", "price", "sale", "sale_price", "sold_out",
                            "num_reviews", "star_rating", "product_category", "full_ingredients", "product_size"])
    assert set(d) == {1, 2}
    assert d[1] == ("Acme Labs", "Night Cream 50ml", f"{UK}/p/1000", "5.00", "N", "N/A", "N", "7", "4.3",
                    "Skin > Face", "Aqua, Glycerin", "250.0ml")
    assert d[2][:9] == ("Acme Labs", "Lip Tint", f"{UK}/p/2000", "3.00", "Y", "2.50", "N", "N/A", "N/A")


def test_uk_rejects(uk):
    assert {r["seq"] for r in uk.rejects.collect()} == {3, 4, 5}


# ---- de ----------------------------------------------------------------------------------


def de_variant(web_id, label, price, original=None, state="CanBeBought"):
    v = {"webId": web_id, "additionalInfo": label, "state": state, "price": {"currency": "EUR", "value": price}}
    if original is not None:
        v["originalPrice"] = {"currency": "EUR", "value": original}
    v["ingredients"] = "Aqua,\r\n Glycerin"
    v["characteristics"] = [{"name": "Typ", "values": ["trocken", "normal"]}]
    return v


@pytest.fixture(scope="module")
def de(spark):
    good = S.de_page(" L'oreal ", "Glow=Serum ", ["11", "12"], {
        "11": de_variant("11", "Rose", 19.9),
        "12": de_variant("12", "Nude", 9.5, original=12.0, state="OutOfStock"),
    })
    missing = S.de_page("A", "B", ["21"], {"21": {"additionalInfo": "x", "state": "CanBeBought", "price": {"value": 1}}})
    sized = S.de_page("Duft", "Eau", ["31"], {"31": de_variant("31", "30 ml", 20.0, original=20.0)}, picker="size")
    rows = [
        (1, 101, "de", "product", f"{DE}/l-oreal_paris/glow-serum/p-555/", 200, good),
        (2, 102, "de", "product", f"{DE}/brand/thing/p-556/", 200, missing),
        (3, 103, "de", "product", f"{DE}/marke/duft/p-557", 200, sized),
    ]
    return build(spark, "de", rows)


def test_de_variants_and_prices(de):
    rows = {(r["seq"], r["variant_pos"]): r for r in de.details.collect()}
    assert set(rows) == {(1, 0), (1, 1), (3, 0)}
    a, b = rows[(1, 0)], rows[(1, 1)]
    assert a["brand_name"] == "L Oreal Paris"
    assert a["product_name"] == "L'oreal GlowSerum"
    assert a["product_url"] == f"{DE}/l-oreal_paris/glow-serum"
    assert (a["price"], a["sale"], a["sale_price"], a["sold_out"]) == ("19.9", "N", "N/A", "N")
    assert (b["price"], b["sale"], b["sale_price"], b["sold_out"]) == ("12.0", "Y", "9.5", "Y")
    assert a["variant_name"] == "Rose" and b["variant_name"] == "Nude"
    # escapes in the embedded state stay as written; only raw CR and LF characters go
    assert a["full_ingredients"] == "Aqua,\\r\\n Glycerin"
    c = rows[(3, 0)]
    assert (c["price"], c["sale"], c["product_size"]) == ("20.0", "N", "30 ml")


def test_de_page_missing_state_field_is_rejected(de):
    assert {r["seq"] for r in de.rejects.collect()} == {2}


# (picker, variant label, selected-variant text) -> (product_size, variant_name); made-up pages
DE_SIZE_CASES = [
    ("size", "30 ml", "30 ml", "30 ml", "71"),         # size type: the label; name falls back to webId
    ("size", "100", "100 ml", "100 ml", "72"),         # the unit of the selected text is appended
    ("color", "Rose", "Rose 50 ml", "50 ml", "Rose"),  # colour: size from the selected text's number and unit
    ("color", "Gold 15 ml", "Gold", "15 ml", "Gold 15 ml"),  # colour: size found in the name
    ("color", "50 ml", "50", "50 ml", "75"),           # a name equal to the size is replaced by webId
    ("hidden", "2,5 ml", "2,5 ml", "2.5 ml", "76"),    # no type: size from the label, decimal comma to dot
    ("hidden", "Set", "", "1 ks", "77"),               # nothing found: the default size
]


def test_de_size_and_name_fallbacks(spark):
    rows = []
    for i, (picker, label, selected, _, _) in enumerate(DE_SIZE_CASES):
        vid = str(71 + i)
        page = S.de_page("P", "S", [vid], {vid: de_variant(vid, label, 5.0)}, picker=picker, selected=selected)
        rows.append((i + 1, 200 + i, "de", "product", f"{DE}/marke/ding/p-{vid}/", 200, page))
    tables = build(spark, "de", rows)
    got = {r["seq"]: (r["product_size"], r["variant_name"]) for r in tables.details.collect()}
    assert got == {i + 1: (c[3], c[4]) for i, c in enumerate(DE_SIZE_CASES)}


def uk_quals(*pairs):
    return [{"selected": {"url": "/lenses/daily-8-6/p/3000", "stock": {"stockLevel": 1},
                          "variantOptionQualifiers": [{"name": n, "value": v} for n, v in pairs]}}]


# (qualifiers, contentUnitPrice, name, price) -> (product_size, variant_name); made-up documents
UK_SIZE_CASES = [
    ((("Size", "3 Pack"),), "£1.00 each", "Cotton Pads", "£3.00", "3 Pack", "N/A"),
    ((("Size", "0EA"),), "£2.00 per 100ml", "Toner", "£5.00", "250.0ml", "N/A"),
    ((("Size", "50ML"),), "60p per 100ml", "Gel", "£1.50", "250ml", "N/A"),
    ((("Color", "Ruby"), ("Size", "0EA")), None, "Lip Tint 4g", "£4.00", "4g", "Ruby"),
    ((("Color", "#N/A"),), "£1.00 per kg", "Balm", "£2.00", "N/A", "N/A"),
    ((("Size", "2 Pack"), ("Base Curve", "8.6")), "£1.00 each", "Lenses", "£9.00", "8 6", "N/A"),
]


def test_uk_size_and_variant_rules(spark):
    rows, reqs = [], []
    for i, (quals, unit, name, price, _, _) in enumerate(UK_SIZE_CASES):
        doc = uk_doc(name=name, price={"formattedValue": price}, baseOptions=uk_quals(*quals))
        if unit is None:
            doc.pop("contentUnitPrice")
        else:
            doc["contentUnitPrice"] = unit
        rows.append((i + 1, 300 + i, "uk", "product", f"{UK}/api/v2/products/{i}", 200, doc))
    tables = build(spark, "uk", rows)
    got = {r["seq"]: (r["product_size"], r["variant_name"]) for r in tables.details.collect()}
    assert got == {i + 1: (c[4], c[5]) for i, c in enumerate(UK_SIZE_CASES)}


def test_uk_entries_become_description_ingredients_and_spec_lines(spark):
    entries = [
        ("informativetext2", "Rich cream: softens<br>skin"),
        ("uses", "Daily"),
        ("ingredients", "<p>Aqua</p>"),
        ("ingredients", "Active ingredients: Zinc "),
        ("WIDTH", "4cm"),
    ]
    doc = uk_doc(productInformation={"entry": [{"key": k, "value": v} for k, v in entries]}, price={"formattedOldValue": "£3.00"})
    tables = build(spark, "uk", [(1, 300, "uk", "product", f"{UK}/api/v2/products/1", 200, doc)])
    row = tables.details.first()
    assert row["descriptions"] == "Rich cream\n Benefit\n: softensskin\n Product Specification:\n Width: 4cm"
    assert (row["full_ingredients"], row["key_ingredients"]) == ("Aqua", "Zinc")
    assert (row["price"], row["sale"], row["sale_price"]) == ("3.00", "Y", "N/A")
    assert tables.fields.first()["spec_lines"] == ["Width: 4cm"]


def test_de_state_ends_with_its_script_and_quoted_null_is_no_ingredient(spark):
    variant = de_variant("11", "Rose", 19.9) | {"ingredients": "null", "primaryCategories": []}
    page = S.de_page("A", "B", ["11"], {"11": variant}).replace("</body>", '<p>"originalPrice":{"value":30.0}</p></body>')
    row = build(spark, "de", [(1, 101, "de", "product", f"{DE}/a/b/p-1/", 200, page)]).details.first()
    assert (row["price"], row["sale"], row["sale_price"], row["full_ingredients"]) == ("19.9", "N", "N/A", "N/A")
    assert row["descriptions"].endswith("Characteristics\n  Typ: trocken,normal")


def test_rules_read_shared_values_instead_of_repeating_them(spark):
    # one made-up page each; only the plans matter
    pages = S.responses(spark, [(1, 101, "de", "product", f"{DE}/a/b/p-1", 200, ""), (2, 102, "uk", "product", "u", 200, "{}")])
    spark.conf.set("spark.sql.debug.maxToStringFields", "2000")
    try:
        de, uk = (shop_fields(pages, None, S.profiles(spark), p)._jdf.queryExecution().optimizedPlan().toString() for p in ("de", "uk"))
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    # the decimal comma of a size
    assert de.count(r"(?<=\d),") == 1
    # the document's top level: read for its only value and for the number of values
    assert uk.count("(allowSingleQuotes,false)") == 2


@pytest.mark.parametrize("profile, first", [("de", "no variant id"), ("uk", "body is not a JSON object")])
def test_null_empty_and_repeated_pages_each_keep_a_row(spark, profile, first):
    # made-up bodies: empty, missing, not UTF-8, and the empty one again
    rows = [(seq, None, profile, "product", "u", 200, text) for seq, text in ((1, ""), (2, None), (3, b"\xff"), (1, ""))]
    found = shop_fields(S.responses(spark, rows), None, S.profiles(spark), profile).select("seq", "reject_reason").collect()
    assert sorted(map(tuple, found)) == [(1, first), (1, first), (2, "body is not valid UTF-8"), (3, "body is not valid UTF-8")]
