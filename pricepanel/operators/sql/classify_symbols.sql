SELECT DISTINCT f.ticker,
  CASE WHEN suffix(f.ticker, '.NS') THEN 'Equity (Nifty 50)'
       WHEN suffix(f.ticker, '-USD') THEN 'Cryptocurrency'
       WHEN f.ticker IN ('GC=F', 'SI=F', 'PL=F', 'PA=F') THEN 'Commodity (Precious Metal)'
       WHEN f.ticker IN ('HG=F', 'ALI=F') THEN 'Commodity (Industrial Metal)'
       WHEN f.ticker IN ('CL=F', 'BZ=F', 'NG=F', 'HO=F', 'RB=F') THEN 'Commodity (Energy)'
       WHEN f.ticker IN ('ZC=F', 'ZW=F', 'ZS=F', 'CC=F', 'KC=F') THEN 'Commodity (Agriculture)'
       ELSE 'Unknown' END AS asset_class
FROM feed_bars f
