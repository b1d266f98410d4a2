"""podium: Spark jobs that turn a crawl of a multi-sport results site into
typed tables, reconcile them against the site's published summaries, and
report medal standings, winners and shares by country, edition and discipline.

Every public function returns a lazy DataFrame; nothing is collected to the
driver.  Sub-packages:

* ``sources``   - declared schemas, table reads and writes, the crawl's page views
* ``functions`` - scalar Column expressions (parsing, scoring, ratios)
* ``operators`` - reusable DataFrame operators (HTML tables, medal pivots, ranks, runs)
* ``plans``     - the jobs and reports, one function per result table
* ``streaming`` - Structured Streaming versions of the acquisition and medal table
"""

import hashlib
from pathlib import Path

DEFAULT_FOCUS_COUNTRY = "USA"

__version__ = "0.1.0"


def release_key() -> str:
    """Version and a digest of this package's source.

    Part of every job folder and resume key, so output written by other code
    is never taken for this code's.
    """
    digest = hashlib.sha1(__version__.encode())
    for path in sorted(Path(__file__).parent.rglob("*.py")):
        digest.update(path.read_bytes())
    return f"{__version__}-{digest.hexdigest()[:10]}"
