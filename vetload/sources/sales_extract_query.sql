-- Saved query: the distinct sales fact of clinical invoice lines.
-- Spark SQL over the source tables registered as views under their names.
-- Parameters: :start (text timestamp) and :as_of (text timestamp; '' means now).
WITH h AS (
    SELECT * FROM doc_header
    WHERE upper(rtrim(Documento)) = 'FAT'
      AND upper(rtrim(Estado)) <> 'A'
      AND Data >= CAST(:start AS TIMESTAMP_NTZ)
      AND Data <= COALESCE(TRY_CAST(:as_of AS TIMESTAMP_NTZ), localtimestamp())
),
l AS (SELECT * FROM doc_line WHERE upper(rtrim(TipoLinha)) = 'P'),
sec AS (SELECT Id, Descricao FROM product_group WHERE Nivel = 'Seccao'),
fam AS (SELECT Id, Descricao FROM product_group WHERE Nivel = 'Familia'),
sub AS (SELECT Id, Descricao FROM product_group WHERE Nivel = 'SubFamilia'),
catalogue AS (
    SELECT pc.NumeroProduto, pc.IdCentro, pc.Pvp1, pc.Pvp4, p.Codigo, p.Descricao,
           sec.Descricao AS Secao, fam.Descricao AS Familia, sub.Descricao AS SubFamilia,
           CASE WHEN p.Descricao ILIKE '%clube%' THEN pc.Pvp4 ELSE pc.Pvp1 END AS PrecoLista
    FROM price_list pc
    JOIN product p ON p.Numero = pc.NumeroProduto
    LEFT JOIN sec ON sec.Id = p.IdSeccao
    LEFT JOIN fam ON fam.Id = p.IdFamilia
    LEFT JOIN sub ON sub.Id = p.IdSubFamilia
    WHERE sec.Descricao ILIKE '%cardiologia%' OR sec.Descricao ILIKE '%imagem%'
       OR fam.Descricao ILIKE '%cirurgia%' OR fam.Descricao ILIKE '%retorno%'
       OR fam.Descricao ILIKE '%consulta%'
)
SELECT DISTINCT
    e.Sigla AS Centro,
    lpad(CAST(day(h.Data) AS STRING), 2, '0') || '-' || lpad(CAST(month(h.Data) AS STRING), 2, '0')
        || '-' || lpad(CAST(year(h.Data) AS STRING), 4, '0') AS DtDocumento,
    h.Documento || ' ' || h.Serie || '/' || CAST(h.Numero AS STRING) AS Documento,
    lpad(CAST(year(h.DataCriacao) AS STRING), 4, '0') || '-' || lpad(CAST(month(h.DataCriacao) AS STRING), 2, '0')
        || '-' || lpad(CAST(day(h.DataCriacao) AS STRING), 2, '0') || ' '
        || lpad(CAST(hour(h.DataCriacao) AS STRING), 2, '0') || ':' || lpad(CAST(minute(h.DataCriacao) AS STRING), 2, '0')
        || ':' || lpad(CAST(second(h.DataCriacao) AS STRING), 2, '0') AS DataCriacao,
    h.NumeroCliente AS IdCliente,
    cli.CEP AS CepCliente,
    cli.BairroMorada AS BairroCliente,
    COALESCE(a.Numero, l.NumeroAnimal) AS IdAnimal,
    c.Secao, c.Familia, c.SubFamilia,
    c.Codigo AS CodProduto,
    c.Descricao AS Produto,
    l.Quantidade,
    l.PV AS PrecoVenda,
    l.ValorTotal AS ValorVenda,
    c.PrecoLista AS PVP1,
    l.SubTotalDescontos AS DescontoRS,
    CAST(c.PrecoLista * l.Quantidade AS DECIMAL(31, 5)) AS ValorTotal,
    lpad(CAST(year(cl.DataCriacao) AS STRING), 4, '0') || '-' || lpad(CAST(month(cl.DataCriacao) AS STRING), 2, '0')
        || '-' || lpad(CAST(day(cl.DataCriacao) AS STRING), 2, '0') || ' '
        || lpad(CAST(hour(cl.DataCriacao) AS STRING), 2, '0') || ':' || lpad(CAST(minute(cl.DataCriacao) AS STRING), 2, '0')
        || ':' || lpad(CAST(second(cl.DataCriacao) AS STRING), 2, '0') AS DataExecucao
FROM h
JOIN l ON l.IdCabecalhoDocumentoVenda = h.Id
JOIN catalogue c ON c.NumeroProduto = l.NumeroProduto AND c.IdCentro = h.IdCentro
LEFT JOIN company e ON e.Id = h.IdEmpresa
LEFT JOIN client cli ON cli.Numero = h.NumeroCliente
LEFT JOIN cart_line cl ON cl.Id = l.IdLinhaCarrinhoVendas
LEFT JOIN animal a ON a.Numero = h.NumeroAnimal
