"""Small hand-made inputs.  All replies, names and addresses here are made up
for the tests."""

from __future__ import annotations

import datetime as dt

from skywave import schemas

T0 = dt.datetime(2024, 3, 10, 12, 0, 0, tzinfo=dt.timezone.utc)

SAT_BODY = ("Alt 10.5\r\n"
            "Range  1532.5 km\r\n"
            "RangeRate 3.2\n"
            "Satellite 1h    2h\n"
            "Tue  10h13  221  10h27  151  14:05\n"
            "  Az 12\n"
            "1.3GHzDoppler 5\n"
            "Sun  0h05\n"
            "Unknown line\n")
DX_BODY = "DX_WxTemp   71.6 F\nDX_WxHumidity 45%  \nDX_grid\tFN31\nDX_Other 5\nDX_WxTempX 1 F"
SPOT_BODY = ("age txcall txgrid rxcall rxgrid mode lat lng hz snr\n"
             "12 K1ABC FN31 G4XYZ IO91 FT8 41.5 -72.25 14074000 -10\n"
             " 5 W1AW/P FN31 DL1AA JO62 CW 41.700001 -72.7 7030000 3\n"
             "7 K1ABC FN31 G4XYZ IO91 FT8 41.5 -72.25 14074000 -10 \n"
             "8 K1ABC FN31 G4XYZ IO91 FT8 41.5 -72.25 14074000\n"
             "9 K1ABC FN31 G4XYZ IO91 FT8 41.5 -72.25 14x74000 -10\n"
             "\n")
CATALOG_BODY = "AO-91\r\n1 43017U 17073E\r\n2 43017  97.7\r\nNO-104\nISS (ZARYA)\n\n"


def captures_rows():
    def cap(i, kind, subject, body, minutes=0):
        return (i, kind, subject, T0 + dt.timedelta(minutes=minutes), "10.0.0.1", "10.0.0.2", body)
    return [
        cap(1, "satellite", " AO-91 ", SAT_BODY),
        cap(2, "dx", "Springfield, Ill.", DX_BODY, 1),
        cap(3, "livespots", None, SPOT_BODY, 2),
        cap(4, "catalog", None, CATALOG_BODY, 3),
        cap(5, "satellite", None, "Alt 1\n", 4),
        cap(6, "weird", "x", "nothing", 5),
        cap(7, "dx", "Nowhere", None, 6),
    ]


def captures_df(spark):
    return spark.createDataFrame(captures_rows(), schemas.CAPTURES)
