SELECT UF, count(*) AS linhas,
       coalesce(UF IN ('AC','AL','AM','AP','BA','CE','DF','ES','GO','MA','MG','MS','MT','PA','PB','PE','PI',
                       'PR','RJ','RN','RO','RR','RS','SC','SE','SP','TO'), false) AS valido
FROM pedidos GROUP BY UF
