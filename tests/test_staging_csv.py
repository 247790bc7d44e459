"""The positional CSV reader on a hand-written feed file (rows made up for this test)."""

from possum import schemas
from possum.sources.feeds import read_staging, read_staging_feeds

PRODUCTS_CSV = (
    'ID,Name,Price,QtyOnHand\n'
    '1,Desk,"$4,500.00",5\n'
    '2,"Lamp, ""Brass""",$ 19.99,\n'
    ' 3 ," Rug ",250,\\N\n'
    '4,NULL,,""\n'
    '5,null,1.00\n'
)


def test_positional_read_with_quotes_and_markers(spark, scratch):
    path = f"{scratch}/products.csv"
    with open(path, "w", encoding="utf-8") as out:
        out.write(PRODUCTS_CSV)
    rows = [tuple(r) for r in read_staging(spark, path, schemas.STG_PRODUCTS).collect()]
    assert sorted(rows, key=lambda r: r[0].strip()) == [
        ("1", "Desk", "$4,500.00", "5"),
        ("2", 'Lamp, "Brass"', "$ 19.99", None),
        (" 3 ", " Rug ", "250", None),
        ("4", None, None, None),
        ("5", "null", "1.00", None),
    ]


def test_feeds_are_tagged_and_padded(spark, scratch):
    path = f"{scratch}/products.csv"
    with open(path, "w", encoding="utf-8") as out:
        out.write(PRODUCTS_CSV)
    df = read_staging_feeds(spark, {"products": path})
    assert df.columns == ["feed"] + [f"c{i}" for i in range(1, 11)]
    rows = df.collect()
    assert len(rows) == 5 and {r.feed for r in rows} == {"products"}
    assert all(r.c5 is None and r.c10 is None for r in rows)
