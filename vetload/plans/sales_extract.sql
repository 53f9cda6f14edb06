-- Distinct sales fact of clinical invoice lines dated from 2023-01-01 to the run time.
-- Plain SQL (DuckDB dialect) over the source tables registered under their names.
WITH h AS (
    SELECT * FROM doc_header
    WHERE upper(rtrim(Documento)) = 'FAT'
      AND upper(rtrim(Estado)) <> 'A'
      AND Data >= TIMESTAMP '2023-01-01 00:00:00'
      AND Data <= localtimestamp
),
l AS (SELECT * FROM doc_line WHERE upper(rtrim(TipoLinha)) = 'P'),
sec AS (SELECT Id, Descricao FROM product_group WHERE Nivel = 'Seccao'),
fam AS (SELECT Id, Descricao FROM product_group WHERE Nivel = 'Familia'),
sub AS (SELECT Id, Descricao FROM product_group WHERE Nivel = 'SubFamilia')
SELECT DISTINCT
    e.Sigla AS Centro,
    strftime(h.Data, '%d-%m-%Y') AS DtDocumento,
    h.Documento || ' ' || h.Serie || '/' || CAST(h.Numero AS VARCHAR) AS Documento,
    strftime(h.DataCriacao, '%Y-%m-%d %H:%M:%S') AS DataCriacao,
    h.NumeroCliente AS IdCliente,
    cli.CEP AS CepCliente,
    cli.BairroMorada AS BairroCliente,
    COALESCE(a.Numero, l.NumeroAnimal) AS IdAnimal,
    sec.Descricao AS Secao,
    fam.Descricao AS Familia,
    sub.Descricao AS SubFamilia,
    p.Codigo AS CodProduto,
    p.Descricao AS Produto,
    l.Quantidade AS Quantidade,
    l.PV AS PrecoVenda,
    l.ValorTotal AS ValorVenda,
    CASE WHEN p.Descricao ILIKE '%clube%' THEN pc.Pvp4 ELSE pc.Pvp1 END AS PVP1,
    l.SubTotalDescontos AS DescontoRS,
    CAST((CASE WHEN p.Descricao ILIKE '%clube%' THEN pc.Pvp4 ELSE pc.Pvp1 END) * l.Quantidade
         AS DECIMAL(31, 5)) AS ValorTotal,
    strftime(cl.DataCriacao, '%Y-%m-%d %H:%M:%S') AS DataExecucao
FROM h
JOIN l ON l.IdCabecalhoDocumentoVenda = h.Id
JOIN price_list pc ON pc.NumeroProduto = l.NumeroProduto AND pc.IdCentro = h.IdCentro
JOIN product p ON p.Numero = pc.NumeroProduto
LEFT JOIN sec ON sec.Id = p.IdSeccao
LEFT JOIN fam ON fam.Id = p.IdFamilia
LEFT JOIN sub ON sub.Id = p.IdSubFamilia
LEFT JOIN company e ON e.Id = h.IdEmpresa
LEFT JOIN client cli ON cli.Numero = h.NumeroCliente
LEFT JOIN cart_line cl ON cl.Id = l.IdLinhaCarrinhoVendas
LEFT JOIN animal a ON a.Numero = h.NumeroAnimal
WHERE sec.Descricao ILIKE '%cardiologia%' OR sec.Descricao ILIKE '%imagem%'
   OR fam.Descricao ILIKE '%cirurgia%' OR fam.Descricao ILIKE '%retorno%'
   OR fam.Descricao ILIKE '%consulta%'
