-- Net volumes of each well beside its share of the node's plan, by the volumes of the 12 months before.
WITH wells AS MATERIALIZED (
    SELECT PROPNUM, BUDGET_NODE, MON_END_DATE, sum(NETGAS_Mcf_Shrunk_w_Ethane) AS gas, sum(NETOIL_Bbl) AS oil,
           sum(NETNGL_Bbl_w_Ethane) AS ngl
    FROM ({{monthly_net_rows}}) GROUP BY ALL
), plans AS MATERIALIZED (
    SELECT * FROM ({{node_plan_variance}})
), candidates AS (
    SELECT w.PROPNUM, w.BUDGET_NODE, n.MON_END_DATE, now.PROPNUM IS NOT NULL OR now.MON_END_DATE IS NOT NULL AS reported,
           now.gas, now.oil, now.ngl
    FROM (SELECT DISTINCT PROPNUM, BUDGET_NODE FROM wells) w
    JOIN (SELECT DISTINCT BUDGET_NODE, MON_END_DATE FROM plans) n ON w.BUDGET_NODE IS NOT DISTINCT FROM n.BUDGET_NODE
    LEFT JOIN wells now ON now.PROPNUM IS NOT DISTINCT FROM w.PROPNUM AND now.BUDGET_NODE IS NOT DISTINCT FROM w.BUDGET_NODE
     AND now.MON_END_DATE = n.MON_END_DATE
), weighed AS (
    SELECT c.PROPNUM, c.BUDGET_NODE, c.MON_END_DATE, c.reported, c.gas, c.oil, c.ngl,
           greatest(coalesce(sum(h.gas), 0), 0) AS gas_weight, greatest(coalesce(sum(h.oil), 0), 0) AS oil_weight,
           greatest(coalesce(sum(h.ngl), 0), 0) AS ngl_weight
    FROM candidates c LEFT JOIN wells h
      ON h.PROPNUM IS NOT DISTINCT FROM c.PROPNUM AND h.BUDGET_NODE IS NOT DISTINCT FROM c.BUDGET_NODE
     AND h.MON_END_DATE < c.MON_END_DATE AND h.MON_END_DATE >= last_day(c.MON_END_DATE - INTERVAL 12 MONTH)
    GROUP BY ALL
), shares AS (
    SELECT *, gas_weight / nullif(sum(gas_weight) OVER node, 0) AS gas_share, oil_weight / nullif(sum(oil_weight) OVER node, 0) AS oil_share,
           ngl_weight / nullif(sum(ngl_weight) OVER node, 0) AS ngl_share
    FROM weighed WINDOW node AS (PARTITION BY BUDGET_NODE, MON_END_DATE)
), compared AS (
    SELECT s.PROPNUM, s.MON_END_DATE, p.ScenarioName, s.BUDGET_NODE,
           CASE WHEN reported THEN gas ELSE 0 END AS actual_gas_mcf, CASE WHEN reported THEN oil ELSE 0 END AS actual_oil_bbl,
           CASE WHEN reported THEN ngl ELSE 0 END AS actual_ngl_bbl,
           p.plan_gas_mcf * gas_share AS plan_gas_mcf, p.plan_oil_bbl * oil_share AS plan_oil_bbl, p.plan_ngl_bbl * ngl_share AS plan_ngl_bbl
    FROM shares s JOIN plans p ON s.BUDGET_NODE IS NOT DISTINCT FROM p.BUDGET_NODE AND s.MON_END_DATE = p.MON_END_DATE
    WHERE reported OR gas_weight > 0 OR oil_weight > 0 OR ngl_weight > 0
)
SELECT *, actual_gas_mcf - plan_gas_mcf AS gas_diff_mcf, actual_oil_bbl - plan_oil_bbl AS oil_diff_bbl,
       actual_ngl_bbl - plan_ngl_bbl AS ngl_diff_bbl
FROM compared
