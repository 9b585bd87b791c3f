"""Default run parameters of the packaged jobs."""

import datetime as dt

COUNTRY = "Republik Sundara"
START = dt.date(2023, 1, 1)
END = dt.date(2024, 12, 31)
WAVE_BUFFER_KM = 50.0
BEACH_SLOPE = 0.1
