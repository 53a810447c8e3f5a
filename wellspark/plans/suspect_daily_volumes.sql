-- Daily volumes over 100 times the median size of the well's volumes of that measure.
WITH volumes AS (
    UNPIVOT (SELECT Aries_Prop_Num, Prod_Dt, Record_Updated, Vol_Gas_Prod_Mcf, Vol_Oil_Prod_Bbl, Vol_Gas_Sales_Mcf, Vol_Oil_Sales_Bbl FROM daily)
    ON Vol_Gas_Prod_Mcf, Vol_Oil_Prod_Bbl, Vol_Gas_Sales_Mcf, Vol_Oil_Sales_Bbl INTO NAME measure VALUE volume
), known AS (
    SELECT * FROM volumes WHERE volume <> 0 AND NOT isnan(volume)
), usual AS (
    SELECT Aries_Prop_Num, measure, median(abs(volume)) AS usual_volume FROM known GROUP BY ALL
)
SELECT k.Aries_Prop_Num, k.Prod_Dt, k.Record_Updated, k.measure, k.volume, u.usual_volume
FROM known k JOIN usual u ON k.Aries_Prop_Num IS NOT DISTINCT FROM u.Aries_Prop_Num AND k.measure = u.measure
WHERE abs(k.volume) > 100 * u.usual_volume
