import re
from pathlib import Path

from rowcast.plans.catalogue import QUERIES

ROOT = Path(__file__).parent.parent
LAYERS = "spec model distributed functions sources operators training streaming jobs plans cli"


def test_layers_do_not_import_from_higher_layers():
    layers = LAYERS.split()
    for index, layer in enumerate(layers):
        for file in [
            *ROOT.glob(f"rowcast/{layer}.py"),
            *ROOT.glob(f"rowcast/{layer}/*.py"),
        ]:
            imported_layers = set(
                re.findall(r"^from rowcast\.(\w+)", file.read_text(), re.MULTILINE)
            )
            assert imported_layers <= set(layers[: index + 1]), file


def test_documentation_lists_every_query():
    documented_queries = re.findall(
        r"^- `(\w+)`", (ROOT / "docs/queries.md").read_text(), re.MULTILINE
    )
    assert sorted(documented_queries) == sorted(QUERIES)
