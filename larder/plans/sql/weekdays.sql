SELECT *
FROM (VALUES (0, 'domingo'), (1, 'segunda'), (2, 'terca'), (3, 'quarta'), (4, 'quinta'),
             (5, 'sexta'), (6, 'sabado')) AS days (order_dow, day_name)
