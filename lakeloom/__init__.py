"""lakeloom: layered (bronze → silver → gold) warehouse jobs on Spark DataFrames.

Public-health feeds (county vaccinations, respiratory surveillance, revoked
provider enrollments) are landed as text with batch lineage, cleaned into typed
silver tables, and merged into star schemas with hashed surrogate keys. A second
workload normalizes exported cloud inventory listings and allocates billed costs.
Every job is a composition of DataFrame operations that Catalyst plans.
"""

from lakeloom.session import configure, scratch_dir

__all__ = ["configure", "scratch_dir"]
