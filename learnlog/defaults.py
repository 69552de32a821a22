"""Default parameters shared by the jobs."""

import datetime

# Inactivity gap that closes a session, in milliseconds (five minutes).
SESSION_TIMEOUT_MS = 300_000

# Length of a report day in milliseconds; a day is always this long, even across
# a clock change, and both of its bounds are exclusive.
DAY_MS = 86_400_000

# Tenant suffixes that end an actor id.
TENANTS = ("@lsf", "@partner", "@demo")
DEFAULT_TENANT = "@lsf"

DEFAULT_ZONE = "UTC"
DEFAULT_DAY = datetime.date(2024, 1, 16)
BACKFILL_FIRST_DAY = datetime.date(2024, 1, 1)
BACKFILL_LAST_DAY = datetime.date(2024, 3, 31)
RISK_CUTOFF = datetime.date(2024, 3, 1)

# Ordered scans (sessions, the mastery running count) split every key into time
# buckets of this width, so a very active key is spread over many tasks.
SCAN_BUCKET_MS = 3_600_000

# Row bound under which a small dimension (the level catalog) is broadcast.
BROADCAST_MAX_ROWS = 1_000_000
# Row bound under which a day's cohort (one actor id per row) is broadcast to
# filter the answer table without shuffling it.
COHORT_BROADCAST_MAX_ROWS = 2_000_000
