"""Tests for loading configuration and merging overlay files."""

import pytest

from keyfold import Index, JoinedLookup, SqlQuery
from keyfold.errors import ConfigError
from keyfold.shop import shop_config


def _load_config_with_overlay(tmp_path, text: str):
    (tmp_path / "overlay.toml").write_text(text)
    return shop_config(tmp_path / "overlay.toml")


def test_default_config():
    config = shop_config()
    orders = config.division("orders")
    assert (config.window_days, config.refresh, orders.key, orders.min_rows) == (
        90,
        ["orders"],
        "order_id",
        10,
    )
    assert (orders.serving.tolerance, orders.serving.max_writers) == (0.01, 2)
    assert orders.serving.indexes == [Index(["customer_id"])]


def test_overlay_adds_domain_and_preserves_existing_enrichments():
    config = shop_config("delivery_timing.toml")
    lookup = config.division("orders").lookup
    assert isinstance(lookup, JoinedLookup) and config.window_days == 30
    assert (
        lookup.enrichments[:-1] == shop_config().division("orders").lookup.enrichments
    )
    assert lookup.enrichments[-1].domain == "delivery_timing"


def test_overlay_replaces_function_with_relative_sql_file(tmp_path):
    (tmp_path / "orders.sql").write_text("SELECT 1")
    domain = (
        _load_config_with_overlay(tmp_path, "domains.orders.sql_file = 'orders.sql'")
        .division("orders")
        .domains["orders"]
    )
    assert domain.query == SqlQuery("SELECT 1") and domain.schema is not None


def test_division_serving_settings_override_global_settings(tmp_path):
    config = _load_config_with_overlay(
        tmp_path, "serving.max_writers = 5\ndivisions.orders.serving.max_writers = 7"
    )
    assert [
        config.division(name).serving.max_writers for name in ("orders", "customers")
    ] == [7, 5]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("divisions.orders.min_row = 1", "min_row"),
        ("refresh = ['parcels']", "parcels"),
        ("divisions.orders.domains.returns.columns = []", "returns"),
        ("divisions.orders.driving_domain = 'tickets'", "driving"),
        ("domains.returns.schema = 'id int'", "exactly one"),
        ("domains.orders.function = 'keyfold.shop.domains:absent'", "absent"),
        ("domains.orders.sql_file = 'absent.sql'", "absent.sql"),
        ("paths.csv = 'only/one'", "warehouse"),
        ("sources.orders.separator = ';'", "comma-separated"),
        ("window_days = ", "overlay.toml"),
    ],
)
def test_invalid_config_raises_descriptive_error(tmp_path, text, complaint):
    with pytest.raises(ConfigError, match=complaint):
        _load_config_with_overlay(tmp_path, text)
