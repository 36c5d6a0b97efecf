"""Sources, domains and divisions for an online shop built on the library."""

from pathlib import Path

from keyfold.plans.config import Config, load_config

CONFIG_DIR = Path(__file__).parent / "config"


def shop_config(*overlays: str | Path) -> Config:
    """Load the shop configuration and apply overlay files. Relative paths are resolved against ``CONFIG_DIR``."""
    return load_config(
        CONFIG_DIR / "shop.toml", *(CONFIG_DIR / overlay for overlay in overlays)
    )
