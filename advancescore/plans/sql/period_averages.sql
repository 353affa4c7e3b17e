SELECT isdn AS ISDN, floor((revenue_202001 + revenue_202002)::DOUBLE / 2 * 100 + 0.5) / 100 AS REVENUE_AVG FROM revenue_2020
