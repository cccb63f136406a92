SELECT * FROM stat_volumes WHERE month BETWEEN DATE '2023-12-01' AND DATE '2024-12-01'
