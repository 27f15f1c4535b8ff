"""Flight-delay analytics on Spark.

Two feeds are turned into star schemas and reports:

* monthly delay causes per carrier and airport (landed history and raw CSV
  downloads), cleaned into on-time and delay-cause percentages;
* per-flight status records (landed rows and raw JSON response pages), cleaned
  and keyed by first appearance.

Everything runs as DataFrame / SQL / Structured Streaming jobs; see the
sub-packages ``sources``, ``functions``, ``operators``, ``plans`` and
``streaming``.
"""

__version__ = "0.1.0"
