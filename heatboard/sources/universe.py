"""Built-in instrument list for users without their own `instruments` table."""

from pyspark.sql import DataFrame, SparkSession

from heatboard import schemas

# Codes and sector names of the 17 sector funds listed in Tokyo.
SECTOR_FUNDS = (
    ("1617", "食品"),
    ("1618", "エネルギー・資源"),
    ("1619", "建設・資材"),
    ("1620", "素材・化学"),
    ("1621", "医薬品"),
    ("1622", "自動車・輸送機"),
    ("1623", "鉄鋼・非鉄"),
    ("1624", "機械"),
    ("1625", "電機・精密"),
    ("1626", "情報通信・サービス"),
    ("1627", "電力・ガス"),
    ("1628", "運輸・物流"),
    ("1629", "商社・卸売"),
    ("1630", "小売"),
    ("1631", "銀行"),
    ("1632", "金融(除く銀行)"),
    ("1633", "不動産"),
)


def build_sector_universe(spark: SparkSession, universe_id: int = 1) -> DataFrame:
    """Return the sector funds as a single universe with the `instruments` schema."""
    rows = [(code, name, universe_id) for code, name in SECTOR_FUNDS]
    return spark.createDataFrame(rows, schemas.TABLE_SCHEMAS["instruments"])
