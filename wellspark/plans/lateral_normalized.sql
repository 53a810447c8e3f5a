-- Monthly gas and oil per 1000 ft of effective lateral.
SELECT PROPNUM, MONTHS, EFF_LAT, GAS_MCF_1000, OIL_BBL_1000 FROM ({{well_performance}})
