"""Check that the documentation stays in sync with the code."""

import re
from pathlib import Path
from shelfwise.sources.shop import Shop

ROOT = Path(__file__).resolve().parent.parent


def test_readme_example_recommends_only_unreviewed_products(spark, small_shop):
    (example,) = re.findall(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
    )
    shop = Shop(spark, small_shop)
    namespace = {"products": shop.products, "reviews": shop.reviews}
    exec(example, namespace)
    recommended, reviewed = (
        set(df.select("user_id", "product_id").collect())
        for df in (namespace["lists"], shop.reviews)
    )
    assert recommended and not recommended & reviewed
