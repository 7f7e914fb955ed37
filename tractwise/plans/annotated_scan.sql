-- Raw cells of the six extracts' clean areas.
WITH t0_d AS (SELECT DISTINCT * FROM acs_income_brackets WHERE geo_id2 <> 'Id2'),
t0_s AS (SELECT * FROM t0_d WHERE geo_id2 IN (SELECT geo_id2 FROM t0_d GROUP BY geo_id2 HAVING count(*) = 1)),
u0 AS (SELECT 'acs_income_brackets' AS source_table, geo_id2 AS blockgroup, c.cell, c.estimate, c.moe FROM t0_s, (VALUES ('vd01', hd01_vd01, hd02_vd01), ('vd02', hd01_vd02, hd02_vd02), ('vd03', hd01_vd03, hd02_vd03), ('vd04', hd01_vd04, hd02_vd04), ('vd05', hd01_vd05, hd02_vd05), ('vd06', hd01_vd06, hd02_vd06), ('vd07', hd01_vd07, hd02_vd07), ('vd08', hd01_vd08, hd02_vd08), ('vd09', hd01_vd09, hd02_vd09), ('vd10', hd01_vd10, hd02_vd10), ('vd11', hd01_vd11, hd02_vd11), ('vd12', hd01_vd12, hd02_vd12), ('vd13', hd01_vd13, hd02_vd13), ('vd14', hd01_vd14, hd02_vd14), ('vd15', hd01_vd15, hd02_vd15), ('vd16', hd01_vd16, hd02_vd16), ('vd17', hd01_vd17, hd02_vd17)) c(cell, estimate, moe)),
t1_d AS (SELECT DISTINCT * FROM acs_median_income WHERE geo_id2 <> 'Id2'),
t1_s AS (SELECT * FROM t1_d WHERE geo_id2 IN (SELECT geo_id2 FROM t1_d GROUP BY geo_id2 HAVING count(*) = 1)),
u1 AS (SELECT 'acs_median_income' AS source_table, geo_id2 AS blockgroup, c.cell, c.estimate, c.moe FROM t1_s, (VALUES ('vd01', hd01_vd01, hd02_vd01)) c(cell, estimate, moe)),
t2_d AS (SELECT DISTINCT * FROM acs_median_age WHERE geo_id2 <> 'Id2'),
t2_s AS (SELECT * FROM t2_d WHERE geo_id2 IN (SELECT geo_id2 FROM t2_d GROUP BY geo_id2 HAVING count(*) = 1)),
u2 AS (SELECT 'acs_median_age' AS source_table, geo_id2 AS blockgroup, c.cell, c.estimate, c.moe FROM t2_s, (VALUES ('vd01', hd01_vd01, hd02_vd01), ('vd02', hd01_vd02, hd02_vd02), ('vd03', hd01_vd03, hd02_vd03)) c(cell, estimate, moe)),
t3_d AS (SELECT DISTINCT * FROM acs_race WHERE geo_id2 <> 'Id2'),
t3_s AS (SELECT * FROM t3_d WHERE geo_id2 IN (SELECT geo_id2 FROM t3_d GROUP BY geo_id2 HAVING count(*) = 1)),
u3 AS (SELECT 'acs_race' AS source_table, geo_id2 AS blockgroup, c.cell, c.estimate, c.moe FROM t3_s, (VALUES ('vd01', hd01_vd01, hd02_vd01), ('vd02', hd01_vd02, hd02_vd02), ('vd03', hd01_vd03, hd02_vd03), ('vd04', hd01_vd04, hd02_vd04), ('vd05', hd01_vd05, hd02_vd05), ('vd06', hd01_vd06, hd02_vd06), ('vd07', hd01_vd07, hd02_vd07), ('vd08', hd01_vd08, hd02_vd08), ('vd09', hd01_vd09, hd02_vd09), ('vd10', hd01_vd10, hd02_vd10)) c(cell, estimate, moe)),
t4_d AS (SELECT DISTINCT * FROM acs_ethnicity WHERE geo_id2 <> 'Id2'),
t4_s AS (SELECT * FROM t4_d WHERE geo_id2 IN (SELECT geo_id2 FROM t4_d GROUP BY geo_id2 HAVING count(*) = 1)),
u4 AS (SELECT 'acs_ethnicity' AS source_table, geo_id2 AS blockgroup, c.cell, c.estimate, c.moe FROM t4_s, (VALUES ('vd01', hd01_vd01, hd02_vd01), ('vd02', hd01_vd02, hd02_vd02), ('vd03', hd01_vd03, hd02_vd03)) c(cell, estimate, moe)),
t5_d AS (SELECT DISTINCT * FROM acs_sex_age WHERE geo_id2 <> 'Id2'),
t5_s AS (SELECT * FROM t5_d WHERE geo_id2 IN (SELECT geo_id2 FROM t5_d GROUP BY geo_id2 HAVING count(*) = 1)),
u5 AS (SELECT 'acs_sex_age' AS source_table, geo_id2 AS blockgroup, c.cell, c.estimate, c.moe FROM t5_s, (VALUES ('vd01', hd01_vd01, hd02_vd01), ('vd02', hd01_vd02, hd02_vd02), ('vd03', hd01_vd03, hd02_vd03), ('vd04', hd01_vd04, hd02_vd04), ('vd05', hd01_vd05, hd02_vd05), ('vd06', hd01_vd06, hd02_vd06), ('vd07', hd01_vd07, hd02_vd07), ('vd08', hd01_vd08, hd02_vd08), ('vd09', hd01_vd09, hd02_vd09), ('vd10', hd01_vd10, hd02_vd10), ('vd11', hd01_vd11, hd02_vd11), ('vd12', hd01_vd12, hd02_vd12), ('vd13', hd01_vd13, hd02_vd13), ('vd14', hd01_vd14, hd02_vd14), ('vd15', hd01_vd15, hd02_vd15), ('vd16', hd01_vd16, hd02_vd16), ('vd17', hd01_vd17, hd02_vd17), ('vd18', hd01_vd18, hd02_vd18), ('vd19', hd01_vd19, hd02_vd19), ('vd20', hd01_vd20, hd02_vd20), ('vd21', hd01_vd21, hd02_vd21), ('vd22', hd01_vd22, hd02_vd22), ('vd23', hd01_vd23, hd02_vd23), ('vd24', hd01_vd24, hd02_vd24), ('vd25', hd01_vd25, hd02_vd25), ('vd26', hd01_vd26, hd02_vd26), ('vd27', hd01_vd27, hd02_vd27), ('vd28', hd01_vd28, hd02_vd28), ('vd29', hd01_vd29, hd02_vd29), ('vd30', hd01_vd30, hd02_vd30), ('vd31', hd01_vd31, hd02_vd31), ('vd32', hd01_vd32, hd02_vd32), ('vd33', hd01_vd33, hd02_vd33), ('vd34', hd01_vd34, hd02_vd34), ('vd35', hd01_vd35, hd02_vd35), ('vd36', hd01_vd36, hd02_vd36), ('vd37', hd01_vd37, hd02_vd37), ('vd38', hd01_vd38, hd02_vd38), ('vd39', hd01_vd39, hd02_vd39), ('vd40', hd01_vd40, hd02_vd40), ('vd41', hd01_vd41, hd02_vd41), ('vd42', hd01_vd42, hd02_vd42), ('vd43', hd01_vd43, hd02_vd43), ('vd44', hd01_vd44, hd02_vd44), ('vd45', hd01_vd45, hd02_vd45), ('vd46', hd01_vd46, hd02_vd46), ('vd47', hd01_vd47, hd02_vd47), ('vd48', hd01_vd48, hd02_vd48), ('vd49', hd01_vd49, hd02_vd49)) c(cell, estimate, moe))
SELECT * FROM u0
UNION ALL SELECT * FROM u1
UNION ALL SELECT * FROM u2
UNION ALL SELECT * FROM u3
UNION ALL SELECT * FROM u4
UNION ALL SELECT * FROM u5
