"""Routing of titled sections, with made-up pages whose results are worked out by hand."""

import shops as S
from shelfwise.operators.dk import section_route
from shelfwise.operators.uk import entry_route
from shelfwise.plans.catalogue import shop_fields


def test_routes(spark):
    titles = spark.createDataFrame(
        [("Ingredienser",), ("Specifikationer",), ("Betaling",), ("Levering & returnering",), ("Om produktet",), ("ingredienser",), (None,)], "t string"
    )
    assert [r[0] for r in titles.select(section_route(titles.t)).collect()] == [
        "ingredients", "specification", "dropped", "dropped", "description", "description", "description"
    ]
    keys = spark.createDataFrame([("Uses",), ("Ingredients",), ("Width",), ("Otherfeatures",), ("Informativetext1",), (None,)], "k string")
    assert [r[0] for r in keys.select(entry_route(keys.k)).collect()] == [
        "dropped", "ingredients", "specification", "description", "description", "description"
    ]


def test_dk_sections_become_description_ingredients_and_lines(spark):
    content = '<div class="ProductAccordionItem__ContentContainer-sc-5v">{}</div>'
    about = '<div class="TabBlock__Wrapper-sc-1"><p>Mild sæbe</p><p> til hænder </p><a>Læs mere</a></div>'
    table = "<table><tr><td>Indhold</td><td>250 ml</td></tr><tr><td>alene</td></tr><tr><td></td><td>tom</td></tr></table>"
    page = S.dk_page(
        brand="Æble", title=["Sæbe"], current="20,00 kr.",
        sections=[
            ("Om produktet", about),
            ("Specifikationer", table),
            ("Betaling", "<table><tr><td>Kort</td><td>ja</td></tr></table>"),
            ("Ingredienser", content.format("<p>Aqua,</p><p>Sodium Oleate</p><p>OBS: ryst flasken</p>")),
        ],
    )
    url = "https://dk.test.example/p/1"
    responses = S.responses(spark, [(1, 11, "dk", "product", url, 200, page)])
    requests = S.requests(spark, [(11, "dk", "product", "GET", url, None, None, 0, None)])
    row = shop_fields(responses, requests, S.profiles(spark), "dk").first()
    assert row["spec_lines"] == ["Indhold: 250 ml", "None: tom"]
    assert row["full_ingredients"] == "Aqua, Sodium Oleate "
    assert row["descriptions"] == "Mild sæbe\n til hænder\n \n Indhold: 250 ml\n None: tom"
