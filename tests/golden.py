"""34 readings of a small ingestion run: hours of March 2004 from the public UCI Air Quality data set.

PM2_5 holds that set's CO(GT) column, as everywhere for this kind of station.
"""

import datetime as dt

GOLDEN_SCHEMA = "timestamp timestamp, region string, PM2_5 double, temperature double, humidity double"
#: timestamp (UTC), region, PM2_5, temperature, humidity
READINGS = """
2004-03-10 18:00,Region1,2.6,13.6,48.9
2004-03-10 19:00,Region1,2.0,13.3,47.7
2004-03-10 20:00,Region1,2.2,11.9,54.0
2004-03-10 21:00,Region1,2.2,11.0,60.0
2004-03-10 22:00,Region1,1.6,11.2,59.6
2004-03-10 23:00,Region1,1.2,11.2,59.2
2004-03-11 00:00,Region1,1.2,11.3,56.8
2004-03-11 01:00,Region1,1.0,10.7,60.0
2004-03-11 02:00,Region1,0.9,10.7,59.7
2004-03-11 03:00,Region1,0.6,10.3,60.2
2004-03-11 05:00,Region1,0.7,11.0,56.2
2004-03-11 06:00,Region1,0.7,10.5,58.1
2004-03-11 07:00,Region1,1.1,10.2,59.6
2004-03-11 08:00,Region1,2.0,10.8,57.4
2004-03-11 09:00,Region1,2.2,10.5,60.6
2004-03-11 10:00,Region1,1.7,10.8,58.4
2004-03-11 11:00,Region1,1.5,10.5,57.9
2004-03-11 12:00,Region1,1.6,9.5,66.8
2004-03-11 13:00,Region1,1.9,8.3,76.4
2004-03-11 14:00,Region1,2.9,8.0,81.1
2004-03-11 15:00,Region1,2.2,8.3,79.8
2004-03-11 16:00,Region1,2.2,9.7,71.2
2004-03-11 17:00,Region1,2.9,9.8,67.6
2004-03-11 18:00,Region1,4.8,10.3,64.2
2004-03-11 19:00,Region1,6.9,9.7,69.3
2004-03-11 20:00,Region1,6.1,9.6,67.8
2004-03-11 21:00,Region1,3.9,9.1,64.0
2004-03-11 22:00,Region1,1.5,8.2,63.4
2004-03-11 23:00,Region1,1.0,8.2,60.8
2004-03-12 00:00,Region1,1.7,8.3,58.5
2004-03-12 01:00,Region1,1.9,7.7,59.7
2004-03-12 02:00,Region1,1.4,7.1,61.8
2004-03-12 03:00,Region1,0.8,7.0,62.3
2004-03-24 18:00,Region1,2.7,10.7,68.5
"""


def golden_rows():
    rows = []
    for line in READINGS.strip().splitlines():
        timestamp, region, *values = line.split(",")
        rows.append((dt.datetime.fromisoformat(f"{timestamp}+00:00"), region, *map(float, values)))
    return rows
