-- Daily rows under the gross-volume names.
SELECT Aries_Prop_Num, Prod_Dt, Vol_Gas_Prod_Mcf AS GRGAS_Mcf_Prod, Vol_Oil_Prod_Bbl AS GROIL_Bbl_Prod,
       Vol_Gas_Sales_Mcf AS GRGAS_Mcf_Sales, Vol_Oil_Sales_Bbl AS GROIL_Bbl_Sales, Record_Updated
FROM daily
