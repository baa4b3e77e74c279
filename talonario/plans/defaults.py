"""Standard parameters of the batch jobs.

Dated reports look back from a reference day: "last year" is the calendar year before it and
"two years ago" the one before that. Every job takes ``as_of``; this is the day the scheduled
runs use unless told otherwise, chosen inside the recorded history (2019 to 2024).
"""

from datetime import date
from decimal import Decimal

AS_OF = date(2024, 6, 15)

MIN_INCOME = 100_000          # tenant income range of the income-band listing
MAX_INCOME = 800_000
MIN_AVG_SALARY = Decimal(800_000)  # staff groups shown in the salary summary
MIN_RENT_RATIO = Decimal(1000)     # rent per square metre above which a property type is shown
FEE_MONTH = 4                 # month of the fee summary
RAISE_MONTH = 3               # month whose fees decide the salary raise
RAISE_THRESHOLD = 1_000_000   # fees below this get the smaller raise
LENDING_EMPLOYEES = (150, 180, 190)
DAILY_FINE_RATE = Decimal("0.03")
