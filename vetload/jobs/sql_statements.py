"""Plain SQL statements of what the jobs compute, for cross-checking them.

Each constant is a self-contained query in DuckDB's dialect over the tables registered
as views under their names. They restate the jobs' semantics in a second engine; the
tests compare both results row for row.
"""

from __future__ import annotations

from importlib import resources

# White space removed by cleaning: Unicode white space and the ASCII separators 0x1C-0x1F.
_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]"


def _clean(expr: str) -> str:
    return f"regexp_replace(coalesce({expr}, ''), '^{_WS}+|{_WS}+$', '', 'g')"


_TS_TEXT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"


def _parse_ts(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{_TS_TEXT}') THEN try_cast({expr} AS TIMESTAMP) END"


_CLASS = """CASE
    WHEN s_sec = 'Cardiologia' AND s_fam NOT IN ('Retorno', 'Consulta', 'Consultas') THEN 'Cardiologia'
    WHEN s_sec = 'Imagem' THEN 'Imagem'
    WHEN s_fam = 'Cirurgia' THEN 'Bloco Cirurgico'
    WHEN s_fam IN ('Retorno', 'Consulta', 'Consultas') THEN 'Clinica'
    ELSE 'Outros' END"""

_HOURS = """CAST(CASE
    WHEN Classificacao = 'Cardiologia' THEN 0.75
    WHEN Classificacao = 'Clinica' AND s_sec = 'Cardiologia' THEN 1.50
    WHEN Classificacao = 'Clinica' AND s_fam IN ('Consulta', 'Consultas') THEN 1.00
    WHEN Classificacao = 'Clinica' THEN 0.50
    WHEN Classificacao = 'Imagem' AND s_cen = 'RB' THEN 0.50
    WHEN Classificacao = 'Imagem' THEN 0.67
    WHEN Classificacao = 'Bloco Cirurgico' THEN 3.00
    ELSE 0.00 END AS DECIMAL(4, 2))"""

# The snapshot with cleaned keys, class, parsed creation time and hours.
_PREPARED_SNAPSHOT = f"""
cleaned AS (
    SELECT *, {_clean('Secao')} AS s_sec, {_clean('Familia')} AS s_fam, {_clean('Centro')} AS s_cen,
           {_parse_ts('DataCriacao')} AS s_ts
    FROM invoice_snapshot
),
classed AS (SELECT *, {_CLASS} AS Classificacao FROM cleaned),
prepared AS (
    SELECT *, CAST(year(s_ts) AS INTEGER) AS Ano, CAST(month(s_ts) AS INTEGER) AS Mes, {_HOURS} AS hora
    FROM classed
)"""

_PERIOD = "CAST(Ano AS VARCHAR) || '-' || lpad(CAST(Mes AS VARCHAR), 2, '0')"

SNAPSHOT_MONTHLY_COUNT_SQL = f"""WITH {_PREPARED_SNAPSHOT}
SELECT Centro, Ano, Mes, CAST(count(*) AS BIGINT) AS Contagem, {_PERIOD} AS Periodo
FROM prepared WHERE Centro IS NOT NULL AND Ano IS NOT NULL AND Mes IS NOT NULL
GROUP BY Centro, Ano, Mes
ORDER BY Ano, Mes, Centro"""

SNAPSHOT_MONTHLY_HOURS_SQL = f"""WITH {_PREPARED_SNAPSHOT}
SELECT Centro, Ano, Mes, CAST(sum(hora) AS DECIMAL(14, 2)) AS Total_Horas, {_PERIOD} AS Periodo
FROM prepared WHERE Centro IS NOT NULL AND Ano IS NOT NULL AND Mes IS NOT NULL
GROUP BY Centro, Ano, Mes
ORDER BY Ano, Mes, Centro"""

SNAPSHOT_CLASS_DISTRIBUTION_SQL = f"""WITH {_PREPARED_SNAPSHOT}
SELECT Classificacao, CAST(count(*) AS BIGINT) AS count FROM prepared
GROUP BY Classificacao ORDER BY count DESC"""

SNAPSHOT_HOURS_SUMMARY_SQL = f"""WITH {_PREPARED_SNAPSHOT}
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT hora) AS BIGINT) AS n_distinct_hours,
       CAST(avg(hora) AS DOUBLE) AS mean_hours
FROM prepared"""

SNAPSHOT_MEAN_HOURS_BY_CLASS_SQL = f"""WITH {_PREPARED_SNAPSHOT}
SELECT Classificacao, CAST(avg(hora) AS DOUBLE) AS mean_hours FROM prepared GROUP BY Classificacao"""

SNAPSHOT_DISTINCT_CLASSES_SQL = f"""WITH {_PREPARED_SNAPSHOT}
SELECT DISTINCT Classificacao FROM prepared ORDER BY Classificacao"""

SNAPSHOT_SERVICE_CLASSES_SQL = f"""WITH {_PREPARED_SNAPSHOT}
SELECT DISTINCT Secao, Familia, Classificacao FROM prepared"""

SNAPSHOT_STANDARD_HOURS_SQL = f"""WITH {_PREPARED_SNAPSHOT}
SELECT DISTINCT Secao, Familia, Centro, Classificacao, hora FROM prepared"""

SNAPSHOT_OUTPUT_NAMES_SQL = f"""WITH {_PREPARED_SNAPSHOT},
classes AS (SELECT DISTINCT Classificacao FROM prepared)
SELECT Classificacao,
       replace(replace(substr(Classificacao, 1, 15), '/', '_'), '\\', '_') || '_Contagem' AS nome_contagem,
       replace(replace(substr(Classificacao, 1, 15), '/', '_'), '\\', '_') || '_Horas' AS nome_horas
FROM classes"""

SNAPSHOT_PREPARED_SQL = f"""WITH {_PREPARED_SNAPSHOT}
SELECT Centro, DtDocumento, Documento, s_ts AS DataCriacao, IdCliente, CepCliente, BairroCliente, IdAnimal,
       Secao, Familia, SubFamilia, CodProduto, Produto, Quantidade, PrecoVenda,
       coalesce(ValorVenda, '0') AS ValorVenda, PVP1, DescontoRS, ValorTotal, DataExecucao,
       Classificacao, Ano, Mes, hora
FROM prepared"""

SNAPSHOT_DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM invoice_snapshot"

SNAPSHOT_VALIDATED_SQL = "SELECT * FROM invoice_snapshot"

SNAPSHOT_YEAR_MONTH_FROM_TEXT_SQL = r"""
SELECT DataCriacao,
       coalesce(CASE WHEN length(DataCriacao) >= 4 AND regexp_full_match(substr(DataCriacao, 1, 4), ' *[+-]?[0-9]+ *')
                     THEN CAST(trim(substr(DataCriacao, 1, 4)) AS INTEGER) END, 2023) AS Ano,
       coalesce(CASE WHEN length(DataCriacao) >= 7 AND substr(DataCriacao, 5, 1) = '-'
                      AND regexp_full_match(substr(DataCriacao, 6, 2), ' *[+-]?[0-9]+ *')
                     THEN CAST(trim(substr(DataCriacao, 6, 2)) AS INTEGER) END, 1) AS Mes
FROM (SELECT DISTINCT DataCriacao FROM invoice_snapshot)"""

SNAPSHOT_COERCED_YEAR_MONTH_SQL = r"""
SELECT DataCriacao,
       coalesce(CASE WHEN regexp_full_match(substr(DataCriacao, 1, 4), ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *')
                     THEN CAST(trunc(CAST(trim(substr(DataCriacao, 1, 4)) AS DECIMAL(38, 6))) AS INTEGER) END,
                2023) AS Ano,
       coalesce(CASE WHEN regexp_full_match(substr(DataCriacao, 6, 2), ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *')
                     THEN CAST(trunc(CAST(trim(substr(DataCriacao, 6, 2)) AS DECIMAL(38, 6))) AS INTEGER) END,
                1) AS Mes
FROM (SELECT DISTINCT DataCriacao FROM invoice_snapshot)"""

SNAPSHOT_ZONE_SUFFIX_CUT_SQL = """
SELECT DataCriacao,
       CASE WHEN contains(DataCriacao, ' -03') THEN split_part(DataCriacao, ' -03', 1)
            WHEN contains(DataCriacao, ' +00') THEN split_part(DataCriacao, ' +00', 1)
            WHEN contains(DataCriacao, ' GMT') THEN split_part(DataCriacao, ' GMT', 1)
            ELSE DataCriacao END AS Limpa
FROM (SELECT DISTINCT DataCriacao FROM invoice_snapshot WHERE DataCriacao IS NOT NULL)"""

SNAPSHOT_MONEY_VALUES_SQL = f"""
WITH t AS (
    SELECT ValorVenda,
           regexp_replace(replace(replace(ValorVenda, ',', '.'), 'R$', ''), '^{_WS}+|{_WS}+$', '', 'g') AS txt
    FROM (SELECT DISTINCT ValorVenda FROM invoice_snapshot)
)
SELECT ValorVenda,
       coalesce(CASE WHEN regexp_full_match(txt, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                     THEN try_cast(txt AS DECIMAL(38, 6)) END, CAST(0 AS DECIMAL(38, 6))) AS Valor
FROM t"""

SNAPSHOT_PARSED_TIMES_SQL = f"""
SELECT DataCriacao, {_parse_ts('DataCriacao')} AS Parsed
FROM (SELECT DISTINCT DataCriacao FROM invoice_snapshot WHERE DataCriacao IS NOT NULL)"""

SNAPSHOT_CLASS_REPORT_SQL = f"""WITH {_PREPARED_SNAPSHOT}
SELECT Classificacao, Centro, Ano, Mes, {_PERIOD} AS Periodo, CAST(count(*) AS BIGINT) AS Contagem,
       CAST(sum(hora) AS DECIMAL(14, 2)) AS Total_Horas
FROM prepared WHERE Centro IS NOT NULL AND Ano IS NOT NULL AND Mes IS NOT NULL
GROUP BY Classificacao, Centro, Ano, Mes"""

# ---- saved snapshots of different ages ------------------------------------------------

_TYPED_SNAPSHOT = rf"""
texts AS (
    SELECT *, CASE WHEN contains(DataCriacao, ' -03') THEN split_part(DataCriacao, ' -03', 1)
                   WHEN contains(DataCriacao, ' +00') THEN split_part(DataCriacao, ' +00', 1)
                   WHEN contains(DataCriacao, ' GMT') THEN split_part(DataCriacao, ' GMT', 1)
                   ELSE DataCriacao END AS created,
           regexp_replace(replace(coalesce(ValorVenda, ''), 'R$', ''), '^{_WS}+|{_WS}+$', '', 'g') AS amount,
           CASE WHEN regexp_full_match(DtDocumento, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
                THEN try_cast(DtDocumento[7:10] || '-' || DtDocumento[4:5] || '-' || DtDocumento[1:2] AS DATE) END AS dated
    FROM invoice_snapshot
),
plain AS (
    SELECT *, CASE WHEN amount IN ('', '-') THEN '0' WHEN contains(amount, ',')
                   THEN replace(replace(amount, '.', ''), ',', '.') ELSE amount END AS number
    FROM texts
),
typed AS (
    SELECT DISTINCT Centro, dated AS DtDocumento, Documento, {_parse_ts('created')} AS DataCriacao, IdCliente, CepCliente,
           BairroCliente, IdAnimal, Secao, Familia, SubFamilia, CodProduto, Produto, Quantidade, PrecoVenda,
           CAST(number AS DECIMAL(18, 2)) AS ValorVenda, PVP1, DescontoRS, ValorTotal,
           {_parse_ts('DataExecucao')} AS DataExecucao
    FROM plain
    WHERE (DtDocumento IS NULL OR dated IS NOT NULL) AND (created IS NULL OR {_parse_ts('created')} IS NOT NULL)
      AND (DataExecucao IS NULL OR {_parse_ts('DataExecucao')} IS NOT NULL)
      AND regexp_full_match(number, '[+-]?[0-9]{{1,16}}(\.[0-9]{{1,2}})?')
)"""

IMPORTED_SNAPSHOT_SQL = f"WITH {_TYPED_SNAPSHOT} SELECT * FROM typed"

_MERGED_HISTORY = f"""{_TYPED_SNAPSHOT},
older AS (SELECT DISTINCT * EXCLUDE (Documento) FROM typed),
newer AS (
    SELECT DISTINCT * REPLACE (
        try_cast(DtDocumento[7:10] || '-' || DtDocumento[4:5] || '-' || DtDocumento[1:2] AS DATE) AS DtDocumento,
        DataCriacao AT TIME ZONE 'America/Sao_Paulo' AS DataCriacao, coalesce(ValorVenda, 0) AS ValorVenda,
        DataExecucao AT TIME ZONE 'America/Sao_Paulo' AS DataExecucao)
    FROM zoned_snapshot WHERE regexp_full_match(DtDocumento, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
),
span AS (SELECT min(DtDocumento) AS first, max(DtDocumento) AS last FROM newer),
replaced AS (SELECT older.* FROM older, span WHERE DtDocumento BETWEEN first AND last),
merged AS (SELECT * FROM newer UNION ALL (FROM older EXCEPT ALL FROM replaced))"""

MERGED_SALES_HISTORY_SQL = f"WITH {_MERGED_HISTORY} SELECT * FROM merged"

REFRESHED_WORKLOAD_REPORT_SQL = f"""WITH {_MERGED_HISTORY},
months AS (SELECT DISTINCT date_trunc('month', DataCriacao) AS touched FROM (FROM newer UNION ALL FROM replaced)
           WHERE DataCriacao IS NOT NULL),
cleaned AS (SELECT *, {_clean('Secao')} AS s_sec, {_clean('Familia')} AS s_fam, {_clean('Centro')} AS s_cen FROM merged),
classed AS (SELECT *, {_CLASS} AS Classificacao, CAST(year(DataCriacao) AS INTEGER) AS Ano,
                   CAST(month(DataCriacao) AS INTEGER) AS Mes FROM cleaned),
prepared AS (SELECT *, {_HOURS} AS hora FROM classed)
SELECT Classificacao, Centro, Ano, Mes, {_PERIOD} AS Periodo, CAST(count(*) AS BIGINT) AS Contagem,
       CAST(sum(hora) AS DECIMAL(14, 2)) AS Total_Horas,
       bool_or(date_trunc('month', DataCriacao) IN (SELECT touched FROM months)) AS Recalculado
FROM prepared WHERE Centro IS NOT NULL AND Ano IS NOT NULL
GROUP BY Classificacao, Centro, Ano, Mes"""

# ---- source tables -------------------------------------------------------------------

LIVE_INVOICES_SQL = """SELECT * FROM doc_header
WHERE upper(rtrim(Documento)) = 'FAT' AND upper(rtrim(Estado)) <> 'A'"""

DOCUMENTS_IN_WINDOW_SQL = """SELECT Id, Data FROM doc_header
WHERE Data >= TIMESTAMP '2023-01-01 00:00:00' AND Data <= localtimestamp"""

DOCUMENTS_BETWEEN_DATES_SQL = """SELECT Id, Data FROM doc_header
WHERE Data >= TIMESTAMP '2023-01-01 00:00:00' AND Data <= CAST(current_date AS TIMESTAMP)"""

DOCUMENT_YEAR_MONTH_SQL = """SELECT Id, CAST(year(DataCriacao) AS INTEGER) AS Ano,
       CAST(month(DataCriacao) AS INTEGER) AS Mes FROM doc_header"""

DOCUMENT_PERIODS_SQL = """SELECT Id, CAST(year(DataCriacao) AS VARCHAR) || '-'
       || lpad(CAST(month(DataCriacao) AS VARCHAR), 2, '0') AS Periodo FROM doc_header"""

DOCUMENT_LABELS_SQL = """SELECT Id, Documento || ' ' || Serie || '/' || CAST(Numero AS VARCHAR) AS Documento
FROM doc_header"""

DOCUMENT_DATES_TEXT_SQL = "SELECT Id, strftime(Data, '%d-%m-%Y') AS DtDocumento FROM doc_header"

CART_TIMES_TEXT_SQL = "SELECT Id, strftime(DataCriacao, '%Y-%m-%d %H:%M:%S') AS DataExecucao FROM cart_line"

CREATION_TIMES_TO_MINUTE_SQL = """SELECT Id,
       date_trunc('minute', DataCriacao + INTERVAL '30001' MILLISECOND) AS DataCriacao FROM doc_header"""

FIRST_CREATION_TIMES_SQL = """SELECT Id, DataCriacao FROM doc_header WHERE DataCriacao IS NOT NULL
ORDER BY Id LIMIT 5"""

CLEANED_GROUP_NAMES_SQL = f"SELECT Id, {_clean('Descricao')} AS Descricao FROM product_group"

CLINICAL_FAMILIES_SQL = """SELECT Id, Descricao FROM product_group
WHERE Nivel = 'Familia' AND (Descricao ILIKE '%cirurgia%' OR Descricao ILIKE '%retorno%'
                             OR Descricao ILIKE '%consulta%')"""

EXTRACT_KEY_SETS_SQL = """
SELECT DISTINCT 'Sections' AS set_name, Id FROM product_group
WHERE Nivel = 'Seccao' AND (Descricao ILIKE '%anestesia%' OR Descricao ILIKE '%cardiologia%'
                            OR Descricao ILIKE '%imagem%')
UNION ALL
SELECT DISTINCT 'Familias' AS set_name, Id FROM product_group
WHERE Nivel = 'Familia' AND (Descricao ILIKE '%cirurgia%' OR Descricao ILIKE '%retorno%'
                             OR Descricao ILIKE '%consulta%')"""

CLINICAL_PRODUCTS_SQL = """SELECT Numero, IdSeccao, IdFamilia FROM product
WHERE IdSeccao IN (SELECT Id FROM product_group WHERE Nivel = 'Seccao'
                   AND (Descricao ILIKE '%cardiologia%' OR Descricao ILIKE '%imagem%'))
   OR IdFamilia IN (SELECT Id FROM product_group WHERE Nivel = 'Familia'
                   AND (Descricao ILIKE '%cirurgia%' OR Descricao ILIKE '%retorno%'
                        OR Descricao ILIKE '%consulta%'))"""

CENTRE_LIST_PRICES_SQL = """SELECT pc.NumeroProduto, pc.IdCentro,
       CASE WHEN p.Descricao ILIKE '%clube%' THEN pc.Pvp4 ELSE pc.Pvp1 END AS PVP1
FROM price_list pc LEFT JOIN product p ON p.Numero = pc.NumeroProduto"""

LINE_SALE_COLUMNS_SQL = """SELECT IdCabecalhoDocumentoVenda AS IdDocumento, Quantidade, PV AS PrecoVenda,
       ValorTotal AS ValorVenda, SubTotalDescontos AS DescontoRS FROM doc_line"""

LINE_VALUES_ZERO_FILLED_SQL = """SELECT IdCabecalhoDocumentoVenda, NumeroProduto,
       coalesce(ValorTotal, CAST(0 AS DECIMAL(18, 2))) AS ValorTotal FROM doc_line"""

DOCUMENT_PRODUCT_LINES_SQL = """SELECT h.Id AS IdDocumento, l.NumeroProduto, l.Quantidade, l.PV
FROM doc_header h JOIN doc_line l ON l.IdCabecalhoDocumentoVenda = h.Id
WHERE upper(rtrim(l.TipoLinha)) = 'P'"""

DOCUMENT_LOOKUPS_SQL = """SELECT h.Id, e.Sigla AS Centro, c.CEP AS CepCliente, c.BairroMorada AS BairroCliente
FROM doc_header h LEFT JOIN company e ON e.Id = h.IdEmpresa
LEFT JOIN client c ON c.Numero = h.NumeroCliente"""

LINE_CENTRE_PRICES_SQL = """SELECT h.Id AS IdDocumento, l.NumeroProduto, h.IdCentro, pc.Pvp1, pc.Pvp4
FROM doc_header h JOIN doc_line l ON l.IdCabecalhoDocumentoVenda = h.Id
LEFT JOIN price_list pc ON pc.NumeroProduto = l.NumeroProduto AND pc.IdCentro = h.IdCentro"""

LINE_PRODUCTS_VIA_PRICE_SQL = """SELECT h.Id AS IdDocumento, l.NumeroProduto, p.Codigo AS CodProduto,
       p.Descricao AS Produto
FROM doc_header h JOIN doc_line l ON l.IdCabecalhoDocumentoVenda = h.Id
LEFT JOIN price_list pc ON pc.NumeroProduto = l.NumeroProduto AND pc.IdCentro = h.IdCentro
LEFT JOIN product p ON p.Numero = pc.NumeroProduto"""

LINE_LIST_VALUES_SQL = """SELECT h.Id AS IdDocumento, l.NumeroProduto,
       CAST((CASE WHEN p.Descricao ILIKE '%clube%' THEN pc.Pvp4 ELSE pc.Pvp1 END) * l.Quantidade
            AS DECIMAL(31, 5)) AS ValorTotal
FROM doc_header h JOIN doc_line l ON l.IdCabecalhoDocumentoVenda = h.Id
LEFT JOIN price_list pc ON pc.NumeroProduto = l.NumeroProduto AND pc.IdCentro = h.IdCentro
LEFT JOIN product p ON p.Numero = pc.NumeroProduto"""

LINE_EXECUTION_TIMES_SQL = """SELECT l.IdCabecalhoDocumentoVenda, l.IdLinhaCarrinhoVendas,
       c.DataCriacao AS DataExecucao
FROM doc_line l LEFT JOIN cart_line c ON c.Id = l.IdLinhaCarrinhoVendas"""

LINE_ANIMAL_ROLES_SQL = """SELECT h.Id AS IdDocumento, ad.Numero AS AnimalDocumento, al.Numero AS AnimalLinha
FROM doc_header h JOIN doc_line l ON l.IdCabecalhoDocumentoVenda = h.Id
LEFT JOIN animal ad ON ad.Numero = h.NumeroAnimal
LEFT JOIN animal al ON al.Numero = l.NumeroAnimal"""

LINE_ANIMALS_SQL = """SELECT h.Id AS IdDocumento, coalesce(ad.Numero, l.NumeroAnimal) AS IdAnimal
FROM doc_header h JOIN doc_line l ON l.IdCabecalhoDocumentoVenda = h.Id
LEFT JOIN animal ad ON ad.Numero = h.NumeroAnimal"""

_STAYS = """SELECT s.*, e.Sigla AS Unidade, w.Descricao AS Zona,
       CASE WHEN w.Descricao ILIKE '%intensiva%' AND upper(rtrim(e.Sigla)) IN ('BL', 'BT', 'CB', 'MA')
            THEN 'UTI' ELSE 'Inter' END AS TipoZona
FROM stay s LEFT JOIN company e ON e.Id = s.IdCentro LEFT JOIN ward w ON w.Id = s.IdZona"""

STAY_LOOKUPS_SQL = f"SELECT Id, Unidade, Zona FROM ({_STAYS})"

STAY_WARD_TYPES_SQL = f"SELECT Id, TipoZona FROM ({_STAYS})"

STAYS_AT_ICU_CENTRES_SQL = f"""SELECT Id, Unidade AS Sigla FROM ({_STAYS})
WHERE upper(rtrim(Unidade)) IN ('BL', 'BT', 'CB', 'MA')"""

STAYS_NEWEST_FIRST_SQL = "SELECT Id, NumeroAnimal, DataEntrada FROM stay ORDER BY DataEntrada DESC NULLS LAST"

HOSPITAL_STAYS_SQL = f"""SELECT NumeroAnimal, DataEntrada, DataSaida, Unidade, Zona, TipoZona FROM ({_STAYS})
ORDER BY DataEntrada DESC NULLS LAST"""


HOSPITAL_OCCUPANCY_SQL = f"""
WITH s AS (SELECT DISTINCT ON (NumeroAnimal, DataEntrada, DataSaida, IdCentro, IdZona) * FROM stay),
j AS (SELECT * FROM ({_STAYS.replace('FROM stay s', 'FROM s')}))
SELECT Unidade, TipoZona, CAST(year(DataEntrada) AS INTEGER) AS Ano, CAST(month(DataEntrada) AS INTEGER) AS Mes,
       CAST(year(DataEntrada) AS VARCHAR) || '-' || lpad(CAST(month(DataEntrada) AS VARCHAR), 2, '0') AS Periodo,
       CAST(count(*) AS BIGINT) AS n_stays, CAST(count(DISTINCT NumeroAnimal) AS BIGINT) AS n_animals,
       CAST(count(*) FILTER (WHERE DataSaida IS NULL) AS BIGINT) AS n_open,
       CAST(count(*) FILTER (WHERE DataSaida < DataEntrada) AS BIGINT) AS n_invalid,
       CAST(coalesce(sum(date_diff('day', CAST(DataEntrada AS DATE), CAST(DataSaida AS DATE)))
                     FILTER (WHERE DataSaida >= DataEntrada), 0) AS BIGINT) AS nights
FROM j WHERE DataEntrada IS NOT NULL
GROUP BY Unidade, TipoZona, year(DataEntrada), month(DataEntrada)"""

LATE_INVOICE_ENTRIES_SQL = """
WITH d AS (
    SELECT e.Sigla AS Centro, h.Data, date_sub('microsecond', h.Data, h.DataCriacao) AS lag
    FROM doc_header h LEFT JOIN company e ON e.Id = h.IdEmpresa
    WHERE upper(rtrim(h.Documento)) = 'FAT' AND upper(rtrim(h.Estado)) <> 'A'
)
SELECT Centro, CAST(year(Data) AS INTEGER) AS Ano, CAST(month(Data) AS INTEGER) AS Mes,
       CAST(year(Data) AS VARCHAR) || '-' || lpad(CAST(month(Data) AS VARCHAR), 2, '0') AS Periodo,
       CAST(count(*) AS BIGINT) AS n_documents,
       CAST(count(*) FILTER (WHERE lag > 7 * 86400000000) AS BIGINT) AS n_late,
       CAST(floor(max(lag) / 86400000000) AS BIGINT) AS max_lag_days
FROM d GROUP BY Centro, year(Data), month(Data)"""


PRODUCT_LINES_REPORT_SQL = f"""
WITH cleaned AS (
    SELECT e.Sigla AS Centro, {_clean('e.Sigla')} AS s_cen, {_clean('s.Descricao')} AS s_sec, {_clean('f.Descricao')} AS s_fam,
           CAST(year(h.DataCriacao) AS INTEGER) AS Ano, CAST(month(h.DataCriacao) AS INTEGER) AS Mes
    FROM doc_line l JOIN doc_header h ON h.Id = l.IdCabecalhoDocumentoVenda
    LEFT JOIN company e ON e.Id = h.IdEmpresa LEFT JOIN product p ON p.Numero = l.NumeroProduto
    LEFT JOIN product_group s ON s.Id = p.IdSeccao AND s.Nivel = 'Seccao'
    LEFT JOIN product_group f ON f.Id = p.IdFamilia AND f.Nivel = 'Familia'
    WHERE upper(rtrim(l.TipoLinha)) = 'P' AND upper(rtrim(h.Documento)) = 'FAT' AND upper(rtrim(h.Estado)) <> 'A'
      AND h.Data BETWEEN TIMESTAMP '2023-01-01' AND CAST(current_date AS TIMESTAMP)
),
classed AS (SELECT *, {_CLASS} AS Classificacao FROM cleaned),
prepared AS (SELECT *, {_HOURS} AS hora FROM classed)
SELECT Classificacao, Centro, Ano, Mes, {_PERIOD} AS Periodo, CAST(count(*) AS BIGINT) AS Contagem,
       CAST(sum(hora) AS DECIMAL(14, 2)) AS Total_Horas
FROM prepared WHERE Centro IS NOT NULL AND Ano IS NOT NULL
GROUP BY Classificacao, Centro, Ano, Mes"""

HOSPITAL_CENSUS_SQL = f"""
WITH s AS (
  SELECT DISTINCT NumeroAnimal, DataEntrada, DataSaida, IdCentro, IdZona, Unidade, TipoZona FROM ({_STAYS})
  WHERE DataEntrada <= current_localtimestamp() AND (DataSaida IS NULL OR DataSaida >= DataEntrada)),
d AS (
  SELECT *, unnest(generate_series(CAST(DataEntrada AS DATE), CAST(least(coalesce(DataSaida, current_localtimestamp()),
    current_localtimestamp()) AS DATE), INTERVAL 1 DAY)) AS Dia FROM s)
SELECT CAST(Dia AS DATE) AS Dia, Unidade, TipoZona, count(*) AS Estadias,
  count(*) FILTER (CAST(DataEntrada AS DATE) = Dia) AS Entradas,
  count(*) FILTER (DataSaida <= current_localtimestamp() AND CAST(DataSaida AS DATE) = Dia) AS Saidas
FROM d GROUP BY ALL"""

AUDITED_LINES_SQL = """
SELECT e.Sigla AS Centro, CASE
    WHEN h.Id IS NULL THEN 'sem_documento'
    WHEN upper(rtrim(l.TipoLinha)) <> 'P' THEN 'nao_produto'
    WHEN coalesce(upper(rtrim(h.Documento)), '') <> 'FAT' THEN 'nao_fatura'
    WHEN coalesce(upper(rtrim(h.Estado)), 'A') = 'A' THEN 'anulada'
    WHEN NOT h.Data BETWEEN TIMESTAMP '2023-01-01' AND current_localtimestamp() THEN 'fora_do_periodo'
    WHEN NOT EXISTS (FROM price_list pc WHERE pc.NumeroProduto = l.NumeroProduto AND pc.IdCentro = h.IdCentro) THEN 'sem_preco'
    WHEN p.Numero IS NULL THEN 'sem_produto'
    WHEN NOT coalesce(regexp_matches(s.Descricao, 'cardiologia|imagem', 'i'), false)
     AND NOT coalesce(regexp_matches(f.Descricao, 'cirurgia|retorno|consulta', 'i'), false) THEN 'fora_do_ambito'
    ELSE 'extraida' END AS Motivo, count(*) AS Linhas, coalesce(sum(l.ValorTotal), 0) AS Valor
FROM doc_line l LEFT JOIN doc_header h ON h.Id = l.IdCabecalhoDocumentoVenda
LEFT JOIN company e ON e.Id = h.IdEmpresa LEFT JOIN product p ON p.Numero = l.NumeroProduto
LEFT JOIN product_group s ON s.Id = p.IdSeccao AND s.Nivel = 'Seccao'
LEFT JOIN product_group f ON f.Id = p.IdFamilia AND f.Nivel = 'Familia'
GROUP BY ALL"""


def snapshot_against_sales_sql() -> str:
    """Both reports joined on class, centre and month, whichever has the row."""
    return f"""
SELECT coalesce(a.Classificacao, b.Classificacao), coalesce(a.Centro, b.Centro), coalesce(a.Ano, b.Ano),
  coalesce(a.Mes, b.Mes), coalesce(a.Periodo, b.Periodo), coalesce(a.Contagem, 0), coalesce(b.Contagem, 0),
  coalesce(b.Contagem, 0) - coalesce(a.Contagem, 0), coalesce(a.Total_Horas, 0), coalesce(b.Total_Horas, 0),
  coalesce(b.Total_Horas, 0) - coalesce(a.Total_Horas, 0)
FROM ({SNAPSHOT_CLASS_REPORT_SQL}) a FULL JOIN ({sales_class_report_sql()}) b
ON a.Classificacao = b.Classificacao AND a.Centro = b.Centro AND a.Ano = b.Ano AND a.Mes = b.Mes"""


def _plans_sql(name: str) -> str:
    return resources.files("vetload.plans").joinpath(name).read_text(encoding="utf-8")


def clinical_sales_sql() -> str:
    """The sales extract."""
    return _plans_sql("sales_extract.sql")


def _prepared_sales_cte() -> str:
    fact = clinical_sales_sql()
    return f"""fact AS ({fact}),
cleaned AS (
    SELECT *, {_clean('Secao')} AS s_sec, {_clean('Familia')} AS s_fam, {_clean('Centro')} AS s_cen,
           {_parse_ts('DataCriacao')} AS s_ts
    FROM fact
),
classed AS (SELECT *, {_CLASS} AS Classificacao FROM cleaned),
prepared AS (
    SELECT *, CAST(year(s_ts) AS INTEGER) AS Ano, CAST(month(s_ts) AS INTEGER) AS Mes, {_HOURS} AS hora
    FROM classed
)"""


def prepared_sales_sql() -> str:
    """The sales extract prepared for reporting."""
    return f"""WITH {_prepared_sales_cte()}
SELECT Centro, DtDocumento, Documento, s_ts AS DataCriacao, IdCliente, CepCliente, BairroCliente, IdAnimal,
       Secao, Familia, SubFamilia, CodProduto, Produto, Quantidade, PrecoVenda,
       coalesce(ValorVenda, CAST(0 AS DECIMAL(18, 2))) AS ValorVenda, PVP1, DescontoRS, ValorTotal,
       DataExecucao, Classificacao, Ano, Mes, hora
FROM prepared"""


def sales_class_report_sql() -> str:
    """Per-class counts and hours of the prepared sales extract."""
    return f"""WITH {_prepared_sales_cte()}
SELECT Classificacao, Centro, Ano, Mes, {_PERIOD} AS Periodo, CAST(count(*) AS BIGINT) AS Contagem,
       CAST(sum(hora) AS DECIMAL(14, 2)) AS Total_Horas
FROM prepared WHERE Centro IS NOT NULL AND Ano IS NOT NULL AND Mes IS NOT NULL
GROUP BY Classificacao, Centro, Ano, Mes"""


def sales_overall_report_sql() -> str:
    """Counts and hours of the prepared sales extract across classes."""
    return f"""WITH {_prepared_sales_cte()}
SELECT Centro, Ano, Mes, {_PERIOD} AS Periodo, CAST(count(*) AS BIGINT) AS Contagem,
       CAST(sum(hora) AS DECIMAL(14, 2)) AS Total_Horas
FROM prepared WHERE Centro IS NOT NULL AND Ano IS NOT NULL AND Mes IS NOT NULL
GROUP BY Centro, Ano, Mes"""


def imaging_slice_sql() -> str:
    """The imaging rows of the per-class report."""
    return f"SELECT * FROM ({sales_class_report_sql()}) WHERE Classificacao = 'Imagem'"


def clinical_sales_by_dates_sql() -> str:
    """The parameterised sales extract with default dates."""
    return _plans_sql("sales_extract_params.sql")


def _prepared_cte_over(fact_sql: str) -> str:
    return f"""fact AS ({fact_sql}),
cleaned AS (
    SELECT *, {_clean('Secao')} AS s_sec, {_clean('Familia')} AS s_fam, {_clean('Centro')} AS s_cen,
           CAST(DataCriacao AS TIMESTAMP) AS s_ts
    FROM fact
),
classed AS (SELECT *, {_CLASS} AS Classificacao FROM cleaned),
prepared AS (
    SELECT *, CAST(year(s_ts) AS INTEGER) AS Ano, CAST(month(s_ts) AS INTEGER) AS Mes, {_HOURS} AS hora
    FROM classed
)"""


def sales_by_dates_class_report_sql() -> str:
    """Per-class counts and hours of the prepared parameterised extract."""
    return f"""WITH {_prepared_cte_over(clinical_sales_by_dates_sql())}
SELECT Classificacao, Centro, Ano, Mes, {_PERIOD} AS Periodo, CAST(count(*) AS BIGINT) AS Contagem,
       CAST(sum(hora) AS DECIMAL(14, 2)) AS Total_Horas
FROM prepared WHERE Centro IS NOT NULL AND Ano IS NOT NULL AND Mes IS NOT NULL
GROUP BY Classificacao, Centro, Ano, Mes"""


def sales_value_by_class_sql() -> str:
    """Sale value, list value and discounts of the prepared sales extract."""
    return f"""WITH {_prepared_sales_cte()}
SELECT Classificacao, Centro, Ano, Mes, {_PERIOD} AS Periodo, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(coalesce(sum(coalesce(ValorVenda, 0)), 0) AS DECIMAL(28, 2)) AS sale_value,
       CAST(coalesce(sum(ValorTotal), 0) AS DECIMAL(38, 5)) AS list_value,
       CAST(coalesce(sum(DescontoRS), 0) AS DECIMAL(28, 2)) AS discount
FROM prepared WHERE Centro IS NOT NULL AND Ano IS NOT NULL AND Mes IS NOT NULL
GROUP BY Classificacao, Centro, Ano, Mes"""


def class_hours_share_sql() -> str:
    """Hours share of each class within its centre and month, and the change from the
    previous calendar month, over the per-class report of the prepared sales extract."""
    return f"""WITH long AS ({sales_class_report_sql()}),
shared AS (
  SELECT *, sum(Total_Horas) OVER (PARTITION BY Centro, Ano, Mes) AS total,
         lag(Ano * 12 + Mes) OVER (PARTITION BY Classificacao, Centro ORDER BY Ano, Mes) AS prev_month,
         lag(Total_Horas) OVER (PARTITION BY Classificacao, Centro ORDER BY Ano, Mes) AS prev_hours
  FROM long)
SELECT Classificacao, Centro, Ano, Mes, Periodo, Contagem, Total_Horas,
       CASE WHEN total <> 0 THEN CAST(Total_Horas AS DOUBLE) / CAST(total AS DOUBLE) END AS hours_share,
       CAST(CASE WHEN prev_month = Ano * 12 + Mes - 1 THEN prev_hours END AS DECIMAL(14, 2)) AS previous_hours,
       CAST(Total_Horas - CASE WHEN prev_month = Ano * 12 + Mes - 1 THEN prev_hours END AS DECIMAL(15, 2))
         AS hours_change
FROM shared"""


def top_products_by_hours_sql() -> str:
    """The five products with the most standard hours per centre and month of the
    prepared sales extract."""
    return f"""WITH {_prepared_sales_cte()},
per_product AS (
  SELECT Centro, Ano, Mes, CodProduto, min(Produto) AS Produto, CAST(count(*) AS BIGINT) AS n_lines,
         CAST(coalesce(sum(hora), 0) AS DECIMAL(14, 2)) AS hours
  FROM prepared
  WHERE Centro IS NOT NULL AND Ano IS NOT NULL AND Mes IS NOT NULL AND CodProduto IS NOT NULL
  GROUP BY Centro, Ano, Mes, CodProduto),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY Centro, Ano, Mes
                                    ORDER BY hours DESC, n_lines DESC, CodProduto ASC) AS INTEGER) AS rank
  FROM per_product)
SELECT Centro, Ano, Mes, {_PERIOD} AS Periodo, rank, CodProduto, Produto, n_lines, hours
FROM ranked WHERE rank <= 5"""


# Narrowing integer types never changes a value: the narrowed headers equal the headers.
NARROWED_DOCUMENTS_SQL = "SELECT * FROM doc_header"


NEWER_SNAPSHOT_IN_LOCAL_TIME_SQL = """
SELECT * REPLACE (DataCriacao AT TIME ZONE 'America/Sao_Paulo' AS DataCriacao,
                  DataExecucao AT TIME ZONE 'America/Sao_Paulo' AS DataExecucao)
FROM zoned_snapshot
"""


def statements_by_job() -> dict[str, str]:
    """Plain SQL by job name, for the jobs whose result plain SQL states."""
    return {
        "snapshot_monthly_count": SNAPSHOT_MONTHLY_COUNT_SQL,
        "snapshot_sorted_monthly_count": SNAPSHOT_MONTHLY_COUNT_SQL,
        "snapshot_monthly_hours": SNAPSHOT_MONTHLY_HOURS_SQL,
        "snapshot_class_distribution": SNAPSHOT_CLASS_DISTRIBUTION_SQL,
        "snapshot_hours_summary": SNAPSHOT_HOURS_SUMMARY_SQL,
        "snapshot_mean_hours_by_class": SNAPSHOT_MEAN_HOURS_BY_CLASS_SQL,
        "snapshot_distinct_classes": SNAPSHOT_DISTINCT_CLASSES_SQL,
        "snapshot_service_classes": SNAPSHOT_SERVICE_CLASSES_SQL,
        "snapshot_standard_hours": SNAPSHOT_STANDARD_HOURS_SQL,
        "snapshot_output_names": SNAPSHOT_OUTPUT_NAMES_SQL,
        "snapshot_prepared_twice": SNAPSHOT_PREPARED_SQL,
        "snapshot_distinct_rows": SNAPSHOT_DISTINCT_ROWS_SQL,
        "validated_snapshot": SNAPSHOT_VALIDATED_SQL,
        "saved_snapshot": SNAPSHOT_VALIDATED_SQL,
        "snapshot_round_trip": SNAPSHOT_VALIDATED_SQL,
        "snapshot_year_month_from_text": SNAPSHOT_YEAR_MONTH_FROM_TEXT_SQL,
        "snapshot_coerced_year_month": SNAPSHOT_COERCED_YEAR_MONTH_SQL,
        "snapshot_zone_suffix_cut": SNAPSHOT_ZONE_SUFFIX_CUT_SQL,
        "snapshot_money_values": SNAPSHOT_MONEY_VALUES_SQL,
        "snapshot_parsed_times": SNAPSHOT_PARSED_TIMES_SQL,
        "snapshot_workload_report": SNAPSHOT_CLASS_REPORT_SQL,
        "streamed_workload": SNAPSHOT_CLASS_REPORT_SQL,
        "newer_snapshot_in_local_time": NEWER_SNAPSHOT_IN_LOCAL_TIME_SQL,
        "live_invoices": LIVE_INVOICES_SQL,
        "documents_in_window": DOCUMENTS_IN_WINDOW_SQL,
        "documents_between_dates": DOCUMENTS_BETWEEN_DATES_SQL,
        "document_year_month": DOCUMENT_YEAR_MONTH_SQL,
        "document_periods": DOCUMENT_PERIODS_SQL,
        "document_labels": DOCUMENT_LABELS_SQL,
        "document_dates_text": DOCUMENT_DATES_TEXT_SQL,
        "cart_times_text": CART_TIMES_TEXT_SQL,
        "creation_times_to_minute": CREATION_TIMES_TO_MINUTE_SQL,
        "first_creation_times": FIRST_CREATION_TIMES_SQL,
        "cleaned_group_names": CLEANED_GROUP_NAMES_SQL,
        "clinical_families": CLINICAL_FAMILIES_SQL,
        "extract_key_sets": EXTRACT_KEY_SETS_SQL,
        "clinical_products": CLINICAL_PRODUCTS_SQL,
        "centre_list_prices": CENTRE_LIST_PRICES_SQL,
        "line_sale_columns": LINE_SALE_COLUMNS_SQL,
        "line_values_zero_filled": LINE_VALUES_ZERO_FILLED_SQL,
        "document_product_lines": DOCUMENT_PRODUCT_LINES_SQL,
        "document_lookups": DOCUMENT_LOOKUPS_SQL,
        "line_centre_prices": LINE_CENTRE_PRICES_SQL,
        "line_products_via_price": LINE_PRODUCTS_VIA_PRICE_SQL,
        "line_list_values": LINE_LIST_VALUES_SQL,
        "line_execution_times": LINE_EXECUTION_TIMES_SQL,
        "line_animal_roles": LINE_ANIMAL_ROLES_SQL,
        "line_animals": LINE_ANIMALS_SQL,
        "stay_lookups": STAY_LOOKUPS_SQL,
        "stay_ward_types": STAY_WARD_TYPES_SQL,
        "stays_at_icu_centres": STAYS_AT_ICU_CENTRES_SQL,
        "stays_newest_first": STAYS_NEWEST_FIRST_SQL,
        "hospital_stays": HOSPITAL_STAYS_SQL,
        "clinical_sales": clinical_sales_sql(),
        "sales_snapshot": clinical_sales_sql(),
        "saved_sales_query": clinical_sales_sql(),
        "incremental_sales_snapshot": clinical_sales_sql(),
        "clinical_sales_by_dates": clinical_sales_by_dates_sql(),
        "prepared_sales": prepared_sales_sql(),
        "sales_class_report": sales_class_report_sql(),
        "sales_extract_and_report": sales_class_report_sql(),
        "sales_overall_report": sales_overall_report_sql(),
        "imaging_slice": imaging_slice_sql(),
        "sales_extract_by_dates_and_report": sales_by_dates_class_report_sql(),
        "hospital_occupancy": HOSPITAL_OCCUPANCY_SQL,
        "late_invoice_entries": LATE_INVOICE_ENTRIES_SQL,
        "sales_value_by_class": sales_value_by_class_sql(),
        "class_hours_share": class_hours_share_sql(),
        "top_products_by_hours": top_products_by_hours_sql(),
        "hospital_census_by_day": HOSPITAL_CENSUS_SQL,
        "audited_lines": AUDITED_LINES_SQL,
        "snapshot_against_sales": snapshot_against_sales_sql(),
        "imported_snapshot": IMPORTED_SNAPSHOT_SQL,
        "merged_sales_history": MERGED_SALES_HISTORY_SQL,
        "refreshed_workload_report": REFRESHED_WORKLOAD_REPORT_SQL,
        "product_lines_report": PRODUCT_LINES_REPORT_SQL,
        "narrowed_documents": NARROWED_DOCUMENTS_SQL,
    }
